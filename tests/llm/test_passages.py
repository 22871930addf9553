"""Tests for passage deduplication against a reference scan of every line and sliding window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, get, lit

from tests.helpers import read_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tonegauge.errors import DataQualityError
from tonegauge.llm import queries
from tonegauge.llm.passages import remove_repeated_passages


def duplicate_word_positions(texts, line_words, passage_words):
    """For each text, yield the positions of words in previously seen lines or passages."""
    seen = set()
    for text in texts:
        tokens, spans, offset = words(text, lower=True), [], 0
        for line in map(words, (text or "").split("\n")):
            if len(line) >= line_words:
                spans.append(("line", offset, offset + len(line)))
            offset += len(line)
        if passage_words:
            spans += [
                ("run", n, n + passage_words)
                for n in range(len(tokens) - passage_words + 1)
            ]
        duplicate_positions = set()
        for kind, start, end in spans:
            span_key = (kind, " ".join(tokens[start:end]))
            duplicate_positions.update(range(start, end) if span_key in seen else ())
            seen.add(span_key)
        yield duplicate_positions


def check(result_df, texts, line_words=20, passage_words=50):
    rows = by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, duplicate_positions in enumerate(
        duplicate_word_positions(texts, line_words, passage_words)
    ):
        text, row, tokens = texts[doc_id], rows[doc_id], words(texts[doc_id])
        assert words(row.text) == [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
        removed_words = [
            word for start, end in row.removed_spans for word in words(text[start:end])
        ]
        assert removed_words == [tokens[i] for i in sorted(duplicate_positions)]
        assert row.removed_words == len(duplicate_positions)
        assert duplicate_positions or row.text == text
    return rows


def test_sample_matches_reference(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = check(
        queries.deduplicated_passages(spark, sample_dir), [row["text"] for row in rows]
    )
    assert 0 < sum(row.removed_words > 0 for row in actual.values()) < len(rows) / 2
    # Only line hashing can remove fewer words than the passage length.
    assert any(0 < row.removed_words < 50 for row in actual.values())


def test_removes_inline_passage_only_if_it_meets_min_length(spark):
    passage = random_text("passage", 50)
    shorter = random_text("shorter", 49)
    texts = [
        f"{passage} then {shorter}",
        f"😀 é {passage.upper()} end\nnext",
        f"so {shorter} too",
    ]
    rows = check(remove_repeated_passages(documents(spark, texts)), texts)
    assert rows[1].text == "😀 é end\nnext"
    assert list(map(tuple, rows[1].removed_spans)) == [(4, 4 + len(passage))]
    assert rows[2].removed_words == 0


def test_periodic_text_is_reduced_to_one_occurrence(spark):
    texts = [
        f"{random_text(period, period)} " * (120 // period) for period in (1, 6, 30, 60)
    ]
    rows = check(remove_repeated_passages(documents(spark, texts)), texts)
    assert [len(words(rows[doc_id].text)) for doc_id in range(4)] == [1, 6, 30, 60]


def test_removed_line_leaves_no_blank_line(spark):
    texts = [
        "menu bar\nfirst",
        "top\nMenu  bar\nrest",
        "menu bar\nlast\nmenu bar",
        "menu bar",
    ]
    rows = by_id(remove_repeated_passages(documents(spark, texts), 2, None))
    assert [rows[n].text for n in range(4)] == [
        "menu bar\nfirst",
        "top\nrest",
        "last",
        "",
    ]


def make_overlapping_texts():
    rng = random.Random(3)
    fragments = ["a ", "b ", "A\n", "c  ", "d\n\n"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(30)]


@pytest.mark.parametrize(
    ("line_words", "passage_words"), [(1, None), (2, 6), (9, 5), (1, 1)]
)
def test_handles_edge_case_texts_and_overlapping_duplicates(
    spark, line_words, passage_words
):
    texts = [*EDGE_CASE_TEXTS, *make_overlapping_texts(), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts))
    result_df = remove_repeated_passages(docs, line_words, passage_words)
    assert check(result_df, texts, line_words, passage_words)[0].spans == "extra"


@pytest.mark.usefixtures("large_table_plans")
def test_works_without_broadcast_joins(spark):
    check(
        remove_repeated_passages(documents(spark, make_overlapping_texts()), 2, 6),
        make_overlapping_texts(),
        2,
        6,
    )


def test_removes_duplicate_at_end_of_very_long_text(spark):
    texts = [
        random_text("tail", 60),
        f"{random_text('long', 200_000)} {random_text('tail', 60)}",
    ]
    assert (
        check(remove_repeated_passages(documents(spark, texts)), texts)[1].removed_words
        == 60
    )


def test_prioritizes_by_rank_then_id_with_nulls_last(spark):
    docs = documents(spark, [random_text(0, 50)] * 4)
    ranked_df = docs.withColumn(
        "trust", get(array(*map(lit, (None, 5, 1, 1))), "doc_id")
    )
    result_df = remove_repeated_passages(ranked_df, rank_col="trust")
    assert rows_of(result_df.select("doc_id", "removed_words")) == [
        (0, 50),
        (1, 50),
        (2, 0),
        (3, 50),
    ]


def test_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    text = random_text(0, 50)
    other_text = random_text(1, 50)
    docs = documents(spark, [text, text, text, other_text, text], [1, 1, 2, 2, None])
    result_df = remove_repeated_passages(docs).select("doc_id", "removed_words")
    assert rows_of(result_df) == [(1, 0), (1, 0), (2, 0), (2, 50), (None, 0)]


def test_duplicate_rows_are_treated_as_one_document(spark):
    passage = random_text(0, 50)
    prefix = random_text(1, 10)
    docs = documents(spark, [f"{prefix} {passage}"] * 300 + [passage], [2] * 300 + [1])
    result_df = remove_repeated_passages(docs).select("doc_id", "text", "removed_words")
    assert rows_of(result_df) == [(1, passage, 0)] + [(2, prefix, 50)] * 300


def test_rejects_non_integer_ids(spark):
    with pytest.raises(DataQualityError, match="doc_id must hold integers"):
        remove_repeated_passages(spark.sql("SELECT 'a1' AS doc_id, 'text' AS text"))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
