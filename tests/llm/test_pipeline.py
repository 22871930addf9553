"""Tests for each corpus pipeline stage's output and its handling of edge-case input."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    by_id,
    random_text,
    with_conflicting_columns,
    words,
)
from tonegauge.errors import LocationError
from tonegauge.llm.tokenizing import default_tokenizer
from tonegauge.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def write_tables(spark, data_dir, docs, labels):
    docs_df = with_conflicting_columns(create_small_dataframe(spark, docs, SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_entropy(rows_by_id):
    word_counts = Counter(
        row.source for row in rows_by_id.values() for _ in words(row.text)
    )
    return -sum(
        n / word_counts.total() * math.log2(n / word_counts.total())
        for n in word_counts.values()
    )


def decode_documents(sequences_df):
    """Reassemble each document's token IDs from the packed sequences and decode them to text."""
    pieces = []
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for sequence in sequences_df.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids)
            == sequence.length
            == sum(p.length for p in sequence.pieces)
            <= 2048
        )
        pieces += [
            (p.doc_id, p.start, ids[p.offset :][: p.length]) for p in sequence.pieces
        ]
    tokens_by_doc = {}
    for doc_id, _, ids in sorted(pieces):
        tokens_by_doc.setdefault(doc_id, []).extend(ids)
    assert {ids.pop() for ids in tokens_by_doc.values()} == {0}
    return {doc_id: tokenizer.decode(ids) for doc_id, ids in tokens_by_doc.items()}


def test_stages_produce_expected_output_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    passage = random_text("passage", 60)
    texts = {n: random_text(n, 200) for n in range(100)}
    texts |= {n: random_text(n, 80).replace(" ", "### ") for n in range(100, 120)}
    texts |= {200: texts[0], 201: mutate_text(texts[1], 0, 2), 202: "too short"}
    texts |= {
        n: f"{random_text(n, 70)} {passage} {random_text(-n, 70)}" for n in (300, 301)
    } | {302: passage}
    rows = [
        (n, text, "en", "big" if n % 4 else "small", len(text))
        for n, text in texts.items()
    ]
    docs = write_tables(
        spark, tmp_path, rows, [(n, int(n < 100)) for n in range(0, 120, 2)]
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs)
    filtered, deduplicated, trimmed, mixed = map(by_id, stage_outputs[:-1])
    assert set(texts) - set(filtered) == {*range(100, 120), 202}
    assert set(filtered) - set(deduplicated) == {200, 201}
    assert set(deduplicated) - set(trimmed) == {302}
    assert {n: row.text for n, row in trimmed.items() if row.text != texts[n]} == {
        301: f"{random_text(301, 70)} {random_text(-301, 70)}"
    }
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert {trimmed[n].source for n in set(trimmed) - set(mixed)} == {"big"}
    entropy_before = source_entropy(trimmed)
    entropy_after = source_entropy(mixed)
    assert entropy_after == pytest.approx(
        entropy_before + 0.9 * (1 - entropy_before), abs=0.005
    )
    assert decode_documents(docs) == {n: row.text for n, row in mixed.items()}

    def interrupt(*_):
        raise InterruptedError

    # Interrupt a run at the third stage, then resume with the first two stages set to fail if rerun.
    stages = corpus_pipeline.STAGES
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], ("stopped", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*[("stopped", interrupt)] * 2, *stages[2:]]
    )
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path), work_dir)) == rows_of(docs)
    assert len(list(tmp_path.glob("work/_versions/*/"))) == 2
    create_small_dataframe(spark, [(1, 0)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet", "append"
    )
    with pytest.raises(LocationError, match="other rows"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)


@pytest.mark.parametrize("sources", [1, 4])
def test_balanced_sources_are_not_downsampled(spark, sources):
    rows = [(n, random_text(n, 10), "en", f"s{n % sources}", 1) for n in range(100)]
    mixed_df = corpus_pipeline.even_out_sources(
        spark, create_small_dataframe(spark, rows, SCHEMA), ""
    )
    assert set(by_id(mixed_df)) == set(range(100))


def test_downsamples_only_large_source_despite_tiny_outlier_source(spark):
    sources = ["large"] * 500 + [f"s{n}" for n in range(20)] * 50
    rows = [
        (n, random_text(n, 100), "en", source, 1) for n, source in enumerate(sources)
    ]
    docs = create_small_dataframe(
        spark, [*rows, (-1, "word", "en", "stray", 4)], SCHEMA
    )
    mixed_df = corpus_pipeline.even_out_sources(spark, docs, "")
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert 50 < source_counts.pop("large") < 100
    assert source_counts == {"stray": 1} | {f"s{n}": 50 for n in range(20)}


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, random_text(0, 60), "en", "a", 1)] * 2 + [
        (None, random_text(1, 30_000), "en", "a", 1)
    ]
    docs = write_tables(spark, tmp_path, rows, [(None, None)])
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes[:5] for result in results[:-1])
    results[-1] = results[-1].select(inline("pieces"))
    filtered, deduplicated, trimmed, mixed, packed = (
        [row[0] for row in rows_of(r)] for r in results
    )
    assert filtered == [50, 50, None]
    assert {row[0] for row in rows} - set(deduplicated) == {4, 6}
    assert deduplicated.count(50) == 1
    assert len(trimmed) == len(rows)
    assert set(mixed) <= set(trimmed) == set(packed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
