"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, size

from tonegauge.llm import sharding
from tonegauge.llm.frames import text_or_empty, words_of
from tonegauge.llm.language_model import (
    SCORE_COLUMNS,
    fit_language_model,
    score_documents,
)
from tonegauge.llm.mixing import mix_sources
from tonegauge.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from tonegauge.llm.packing import tokenize_into_pieces, pack_pieces
from tonegauge.llm.passages import remove_repeated_passages
from tonegauge.llm.quality import classify_quality
from tonegauge.llm.templates import extract_main_text
from tonegauge.llm.token_files import TokenFiles, write_token_files
from tonegauge.sources.workspace import materialize, new_folder

SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from the documents, keeping the first occurrence.

    Applies to lines of at least 20 words and passages of at least 50. ``removed_spans`` gives
    their positions in the original text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to a more balanced source mix of the same size, one row per sample."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select(
        "doc_id", "source", size(words_of("text")).cast("long").alias("n_tokens")
    )
    mixture = mix_sources(materialize(sizes), tokens=col("n_tokens"))
    return mixture.rows.withColumn("exponent", lit(mixture.exponent))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = (
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one seventh from model training.

    The holdout set is selected by a hash of the id. Documents with a null id are used for training.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return score_documents(docs, model).select("doc_id", "held_out", *SCORE_COLUMNS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned filters."""
    return classify_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, with ``slot`` as the position in the shard.

    Starts from a round-robin slot map and rebalances it by bytes. Identical texts are co-located
    unless together they would overflow the shard. Assignment is size-based, so ``grown_shard``
    (the key-based assignment for nine shards) is null. Null text is treated as an empty string.
    """
    text = text_or_empty("text")
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
        )
    )
    records = sharding.RecordColumns(group_col="text_crc32")
    maps_dir = new_folder(spark, "slot-maps")
    initial_map = sharding.SlotMap.even(SHARDS)
    for version in (
        initial_map,
        sharding.rebalance(doc_sizes, initial_map, records=records, tolerance=0),
    ):
        version.save(spark, maps_dir)
    slot_map = sharding.SlotMap.load(spark, maps_dir)
    sharded_df = sharding.number_within_shards(
        sharding.assign_shards(doc_sizes, slot_map, records)
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=2)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through flat files and return each document's span and checksum."""
    output_dir = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    stored_docs = TokenFiles.open(spark, output_dir).documents()
    return stored_docs.select(
        col("key").alias("doc_id"), "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
