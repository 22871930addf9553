"""Training and scoring with a hashed maximum-entropy language model.

``P(word | history) = P(class | history) * P(word | class)``. The first factor is log-linear in
hashed n-gram and skip-gram features. The second uses add-one smoothed counts of all training words
plus a single unknown word. With zero weights, the product reduces to that add-one unigram model,
which is also reported as the baseline.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Words are identified by a 64-bit hash, which also determines the class of rare and unknown words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tonegauge.llm import maxent
from tonegauge.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    lengths_to_offsets,
    pack_token_ids,
    split_words,
)
from tonegauge.llm.frames import limit_batch_bytes, text_or_empty
from tonegauge.llm.waves import ENCODED_SCHEMA, TrainingSettings, train_in_waves
from tonegauge.sources.workspace import claim_folder, materialize, scratch_folder

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

_END_WORD = 0
_BATCH_BYTES = 8 * MEGABYTE


class FrequentWords(NamedTuple):
    """The end token and the most frequent words in rank order, with their counts."""

    words: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has one row per training ``word`` and stays distributed."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: FrequentWords
    priors: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    state_folder: str | None = None,
) -> LanguageModel:
    """Count all tokens in the corpus, then train on them for one epoch.

    If ``state_folder`` is set, interrupted training resumes after the last completed wave.

    Null or empty text yields only the end token, duplicate rows all count, and texts are never
    truncated. Frequency ties are broken by hash. The nullable ID is used only to distribute
    duplicate texts across shards. Results are independent of partitioning, unless identical rows
    skew a shard and are redistributed by position. With empty input, every word is unknown.
    """
    spark = docs_df.sparkSession
    limit_batch_bytes(spark)
    texts_df = docs_df.select(
        xxhash64(id_col, text_col).alias("draw"), text_or_empty(text_col).alias("text")
    )
    if state_folder:
        input_fingerprint = texts_df.agg(
            count("*"), F.sum(col("draw").cast("decimal(38,0)"))
        ).first()
        claim_folder(spark, state_folder, repr((settings, *input_fingerprint)))
    counts_df = materialize(_count_words(texts_df.select("text")))
    total_tokens, vocab_size, frequent_words = _summarize_vocabulary(
        counts_df, settings.broadcast_words
    )
    singleton_vocab = FrequentWords(
        *(column[: maxent.SINGLETON_CLASSES] for column in frequent_words)
    )
    priors = maxent.branch_priors(_class_mass(counts_df, singleton_vocab))
    with (
        nullcontext(state_folder) if state_folder else scratch_folder(spark, "waves")
    ) as folder:
        weights = train_in_waves(
            _encode(texts_df, singleton_vocab.words),
            total_tokens,
            priors,
            settings,
            folder,
        )
    return LanguageModel(
        counts_df, total_tokens, vocab_size, frequent_words, priors, weights
    )


def score_documents(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with language model scores.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
    ``train_tokens`` is the size of the training set. ``score`` is the log10 probability of the full
    text under the model, and ``base_score`` is the same under the add-one unigram baseline.

    Null or empty text yields only the end token, and duplicate rows are scored separately. These
    five columns overwrite input columns with the same names; other columns pass through. Empty
    input returns no rows.
    """
    limit_batch_bytes(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (*model.frequent, model.priors, model.weights)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_counts, priors, weights = broadcast_model.value
        vocab_index = pd.Index(frequent_words)
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            word_hashes, codes, offsets = _tokens(batch["text"])
            weights = maxent.upcast_for_scoring(weights, len(codes))
            ranks = vocab_index.get_indexer(word_hashes)
            counts = np.where(ranks < 0, 0, frequent_counts[ranks])
            is_rare = (ranks < 0)[codes]
            lift = maxent.log10_lift(
                weights, priors, maxent.encode_tokens(word_hashes, ranks)[codes]
            )
            rare_offsets = lengths_to_offsets(is_rare)[offsets].astype(np.int32)
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "n_tokens": np.diff(offsets),
                    "known": np.add.reduceat(
                        (counts > 0)[codes], offsets[:-1], dtype=np.int64
                    ),
                    "log_counts": np.add.reduceat(
                        np.log10(counts + 1)[codes], offsets[:-1]
                    ),
                    "lift": np.add.reduceat(lift, offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, word_hashes[codes[is_rare]]
                    ),
                }
            )

    passthrough_cols = docs_df.drop(text_col, *SCORE_COLUMNS).columns
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    passthrough_struct = struct(
        *[f"`{name.replace('`', '``')}`" for name in passthrough_cols], train_tokens
    )
    input_df = docs_df.select(
        passthrough_struct.alias("carried"), text_or_empty(text_col).alias("text")
    )
    scores_ddl = (
        "n_tokens long, known long, log_counts double, lift double, rare array<long>"
    )
    scored_df = input_df.mapInArrow(
        score_batches,
        StructType([input_df.schema["carried"], *StructType.fromDDL(scores_ddl)]),
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    rare_stats_df = (
        scored_df.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = (
        col("log_counts") + zeroifnull("rare_logs") - col("n_tokens") * log_total
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "carried.*",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("lift")).alias("score"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's dictionary code, and per-text token offsets."""
    tokenized = split_words(texts)
    word_hashes = np.append(tokenized.dictionary_hashes().view(np.int64), _END_WORD)
    codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(word_hashes) - 1)
    return word_hashes, codes, tokenized.offsets + np.arange(len(tokenized.offsets))


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            word_hashes, codes, _ = _tokens(batch["text"])
            yield pa.record_batch({"word": word_hashes, "count": np.bincount(codes)})

    partial_counts_df = texts_df.mapInArrow(count_batch_words, "word long, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _summarize_vocabulary(
    counts_df: DataFrame, max_words: int
) -> tuple[int, int, FrequentWords]:
    """Return the token count, vocabulary size and up to ``max_words`` top words seen twice or more.

    The frequency cutoff comes from a histogram of the counts, to avoid sorting the full vocabulary.
    """
    count_bucket = floor(8 * log2("count"))
    is_end = col("word") == _END_WORD
    agg_exprs = (
        count("*"),
        F.sum("count"),
        F.sum(when(is_end, col("count")).otherwise(0)),
    )
    vocab_size = 0
    total_tokens = 0
    end_count = 0
    min_bucket = math.inf
    for bucket, words, num_tokens, num_texts in sorted(
        counts_df.groupBy(count_bucket).agg(*agg_exprs).collect()
    )[::-1]:
        vocab_size = vocab_size + words
        total_tokens = total_tokens + num_tokens
        end_count = end_count + num_texts
        if bucket > 0 and vocab_size <= max_words:
            min_bucket = bucket
    top_words = counts_df.where(~is_end & (count_bucket >= min_bucket)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = np.append(_END_WORD, top_words["word"])
    word_counts = np.append(end_count, top_words["count"])
    return total_tokens, vocab_size, FrequentWords(words, word_counts)


def _class_mass(counts_df: DataFrame, singleton_vocab: FrequentWords) -> np.ndarray:
    """Sum add-one smoothed word counts per class. Shared classes split the unknown word's count."""
    singleton_mass = np.zeros(maxent.SINGLETON_CLASSES)
    singleton_mass[: len(singleton_vocab.counts)] = singleton_vocab.counts + 1
    bucket_totals = (
        counts_df.where(col("word") != _END_WORD)
        .groupBy(pmod("word", lit(maxent.SINGLETON_CLASSES)))
        .agg(F.sum(col("count") + 1))
        .toArrow()
    )
    shared_mass = np.zeros(maxent.SINGLETON_CLASSES, np.int64)
    shared_mass[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    np.subtract.at(
        shared_mass,
        singleton_vocab.words[1:] % maxent.SINGLETON_CLASSES,
        singleton_vocab.counts[1:] + 1,
    )
    return np.append(singleton_mass, shared_mass + 1 / maxent.SINGLETON_CLASSES)


def _encode(texts_df: DataFrame, singleton_class_words: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(singleton_class_words)
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            word_hashes, codes, offsets = _tokens(batch["text"])
            tokens = maxent.encode_tokens(
                word_hashes, vocab_index.get_indexer(word_hashes)
            )
            doc_lengths = np.diff(offsets)
            columns = [
                batch["draw"],
                doc_lengths,
                pack_token_ids(tokens[codes], doc_lengths),
            ]
            yield pa.record_batch(columns, ["draw", "n_tokens", "tokens"])

    return texts_df.mapInArrow(encode_batches, ENCODED_SCHEMA)
