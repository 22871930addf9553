"""Turn raw documents into packed training sequences in five stages, persisting each one's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Rerun the same command to resume an interrupted run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    inline,
    length,
    struct,
    when,
    xxhash64,
)

from tonegauge.llm.mixing import MixTarget, mix_sources
from tonegauge.llm.near_duplicates import keep_one_per_group
from tonegauge.llm.packing import tokenize_into_pieces, pack_sequences
from tonegauge.llm.passages import remove_repeated_passages
from tonegauge.llm.quality import filter_by_quality
from tonegauge.llm.queries import read_table
from tonegauge.session import build_session
from tonegauge.sources.versions import current_version, new_version
from tonegauge.sources.workspace import claim_folder, new_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Upsampling would undo the deduplication, so sources are rebalanced by downsampling only.
MIX_TARGET = MixTarget(budget_share=None, max_epochs=1.0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules learned from ``labels``.

    Null and empty texts fail the checks. Each row is evaluated on its own text, regardless of id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingle similarity >= 0.8).

    Rows with no words or a null id are always kept. If rows share a retained id, only one is kept.
    """
    return keep_one_per_group(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines (20+ words) and passages (50+ words), and drop documents left empty.

    The occurrence with the smallest id is kept. Identical rows count as one document and get the
    same result. Rows with a null id and texts that were already null or empty are unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    changed = col("removed_words") > 0
    n_chars = when(changed, length("text").cast("long")).otherwise(col("n_chars"))
    document = struct(
        *[
            n_chars.alias(name) if name == "n_chars" else name
            for name in DOCUMENT_COLUMNS
        ]
    )
    # Filter pushdown would evaluate the removal twice, so drop rows by giving inline no elements.
    return deduped_df.select(
        inline(when(~changed | (col("text") != ""), array(document)))
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling, dropping no more words than their weights require.

    Null is treated as its own source, and no row is duplicated.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), MIX_TARGET).rows.select(
        *DOCUMENT_COLUMNS
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of at most 2,048 tokens, one row per sequence.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, and ``pieces`` records the
    position of each document piece. A null text yields only the end token, duplicate rows are all
    packed, and pieces of equal length are ordered by id.
    """
    return pack_sequences(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``work_folder`` (by default a new folder under the shared folder)
    for the next stage to read. Intermediate tables written by this run are deleted once the next
    is committed. A rerun with the same folder and inputs resumes after the last committed stage.

    Every stage ignores columns outside ``DOCUMENT_COLUMNS``, processes texts of any length without
    truncation, and returns no rows for empty input.
    """
    if work_folder:
        claim_folder(spark, work_folder, _input_fingerprint(spark, sf_dir))
    folder = work_folder or new_folder(spark, "corpus")
    previous = None
    latest = current_version(spark, folder)
    n_completed = latest.number if latest else 0
    docs = (
        spark.read.parquet(latest.folder)
        if latest
        else read_table(spark, sf_dir, "documents")
    )
    for stage_index, (name, stage) in enumerate(STAGES[n_completed:], n_completed):
        with new_version(spark, folder, follows=stage_index) as pending:
            stage(spark, docs, sf_dir).write.parquet(pending.folder)
            pending.notes["stage"] = name
        if previous:
            previous.discard()
        docs = spark.read.parquet(pending.folder)
        previous = pending
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the input files' paths, sizes and modification times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(
        [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return f"the files {files_df.agg(digest).first()[0]} of {sf_dir}"


def main() -> None:
    """Run the pipeline from the command line, and print the folder that holds the sequences."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder, or that of a run to continue")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.data, args.output)
    print(current_version(spark, args.output).folder)


if __name__ == "__main__":
    main()
