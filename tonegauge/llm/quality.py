"""Quality filtering with two fixed checks and a learned decision list, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tonegauge.llm.decision_lists import (
    StoppingCriteria,
    DecisionList,
    learn_decision_list,
)
from tonegauge.llm.frames import filter_by_keys
from tonegauge.llm.text_statistics import (
    BASE_COUNTS,
    FEATURES,
    EXTRA_COUNTS,
    with_text_statistics,
)
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Learn rules from labelled documents and classify all documents, reading each text once.

    Return one row per input row with the id, the counts from ``with_text_statistics``, the result
    of ``apply_quality_rules`` and a ``text_hash``. Null or empty texts fail the fixed checks, and
    texts are never truncated. Rows with duplicate or null ids are classified independently.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    hashed = with_text_statistics(texts).withColumn("text_hash", xxhash64("text"))
    statistics = materialize(hashed.drop("text"))
    doc_labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).alias("quality")
    )
    classified = apply_quality_rules(
        statistics, learn_quality_rules(statistics, doc_labels, stopping_criteria)
    )
    result_cols = ("base_failed", "kept", "rule", "text_hash")
    return classified.select(
        col("doc_id").alias(id_col), *BASE_COUNTS, *result_cols, *EXTRA_COUNTS
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with the input columns unchanged."""
    rejected = classify_quality(docs, labels, id_col=id_col, text_col=text_col).filter(
        "NOT kept"
    )

    def build_join_key(text_hash: Column) -> Column:
        return struct(col(id_col).alias("id"), text_hash.alias("text_hash"))

    rejected_keys = materialize_with_size(
        rejected.select(build_join_key(col("text_hash")).alias("document"))
    )
    return filter_by_keys(
        docs, build_join_key(xxhash64(text_col)), rejected_keys, "anti"
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
) -> DecisionList:
    """Learn rules that predict a ``quality`` label of 0, training on all labelled documents.

    Both inputs must have ``doc_id``. Null and unmatched labels are ignored, and a document with
    several labels uses the highest. With no labels, the decision list is empty.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("int")).alias("quality")
    )
    examples = statistics.select("doc_id", *FEATURES).join(doc_labels, "doc_id")
    return learn_decision_list(
        examples, FEATURES, col("quality") == 0, col("doc_id"), stopping_criteria
    )


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add ``base_failed``, the first learned ``rule`` that rejects the row, and ``kept``.

    A text fails the fixed checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words in repeated windows. The three columns replace input
    columns of the same names.
    """
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    classified = statistics.withColumns(
        {"base_failed": base_failed, "rule": rules.first_match()}
    )
    return classified.withColumn("kept", ~col("base_failed") & col("rule").isNull())
