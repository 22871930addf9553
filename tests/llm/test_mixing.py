"""Tests for temperature mixing: the exponent, per-source budgets and sampled rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, struct, xxhash64

from tests.helpers import rows_of
from tests.llm.corpus import random_text, uses_python_udf, with_conflicting_columns
from tonegauge.llm import queries
from tonegauge.llm.mixing import MixTarget, mix_sources
from tonegauge.sources.tables import create_small_dataframe

DOC_COUNTS_BY_SOURCE = {"web": 1500, "books": 400, None: 80, "code": 20}
WORDS_PER_DOC = 5
SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        name for name, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    return create_small_dataframe(
        spark,
        [(n, s, random_text(n, WORDS_PER_DOC)) for n, s in enumerate(sources)],
        SCHEMA,
    )


def expected_source_weights(exponent):
    raw_weights = {
        name: count**exponent for name, count in DOC_COUNTS_BY_SOURCE.items()
    }
    return {
        name: value / sum(raw_weights.values()) for name, value in raw_weights.items()
    }


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights.values())


def test_sampled_rows_match_block_permutation_reference(docs):
    low, high = 0.0, 1.0
    for _ in range(32):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if entropy(expected_source_weights(middle)) > 1.5
            else (low, middle)
        )

    # Use Spark only to compute the hashes: each row's block and that block's sort key per epoch.
    block = struct(struct("source"), pmod(xxhash64(lit(0), "doc_id"), lit(16)))
    sort_keys = array(*[xxhash64(lit(0), lit(epoch), block) for epoch in range(50)])
    blocks = defaultdict(lambda: defaultdict(list))
    expected = {}
    for doc_id, source, epoch_keys in docs.select(
        "doc_id", "source", sort_keys
    ).collect():
        blocks[source][tuple(epoch_keys)].append(doc_id)
    for source, weight in expected_source_weights(high).items():
        budget, tokens_read = weight * 2000 * WORDS_PER_DOC, 0
        for epoch in range(50):
            for _, ids in sorted(
                blocks[source].items(), key=lambda item: item[0][epoch]
            ):
                if tokens_read + len(ids) * WORDS_PER_DOC / 2 < budget:
                    expected |= {
                        (doc_id, epoch): tokens_read / budget for doc_id in ids
                    }
                tokens_read += len(ids) * WORDS_PER_DOC

    mixed_df = mix_sources(
        docs, MixTarget(entropy_bits=1.5, max_epochs=50, blocks_per_source=16)
    ).rows
    assert {
        (r.doc_id, r.epoch): r.position for r in mixed_df.collect()
    } == pytest.approx(expected)


def test_weights_and_sampled_rows_match_target_entropy(docs):
    mixture = mix_sources(docs, MixTarget(entropy_bits=1.5, max_epochs=50))
    weights = expected_source_weights(mixture.exponent)
    assert entropy(weights) == pytest.approx(1.5)
    assert {
        row.source: row.weight for row in mixture.weights.collect()
    } == pytest.approx(weights)
    assert not uses_python_udf(mixture.rows)

    rows = mixture.rows.collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        doc_counts = Counter(row.doc_id for row in source_rows)
        epochs = weight * 2000 / DOC_COUNTS_BY_SOURCE[source]
        assert len(source_rows) == pytest.approx(weight * 2000, abs=2)
        assert set(doc_counts.values()) <= {math.floor(epochs), math.ceil(epochs)}
        assert sum(row.position < 0.5 for row in source_rows) == pytest.approx(
            len(source_rows) / 2, abs=3
        )
        assert all(0 <= row.position < 1 for row in source_rows)


@pytest.mark.parametrize("evenness", [0, 0.5, 1])
def test_evenness_interpolates_between_corpus_and_uniform_entropy(docs, evenness):
    exponent = mix_sources(docs, MixTarget(evenness, max_epochs=50)).exponent
    corpus_entropy = entropy(expected_source_weights(1))
    assert entropy(expected_source_weights(exponent)) == pytest.approx(
        corpus_entropy + evenness * (2 - corpus_entropy)
    )


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    mixture = mix_sources(docs, MixTarget(evenness=1, max_epochs=3))
    assert expected_source_weights(mixture.exponent)[
        "code"
    ] * 2000 / DOC_COUNTS_BY_SOURCE["code"] == pytest.approx(3)
    assert mixture.rows.agg(F.max("epoch")).first()[0] == 2


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_rows(df, seed):
        return rows_of(
            mix_sources(df, MixTarget(seed=seed)).rows.select("doc_id", "epoch")
        )

    assert (
        sample_rows(docs.repartition(5), 0)
        == sample_rows(docs, 0)
        != sample_rows(docs, 1)
    )


@pytest.mark.usefixtures("large_table_plans")
def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "z"),
    ]
    rows += [(4, "a", random_text(0, 100_000)), (5, "wordless", None)]
    mixed_df = mix_sources(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    ).rows
    expected = [(n, 0, 1.0, "extra") for n in (1, 2, 3, 3, 4, None)]
    assert (
        rows_of(mixed_df.select("doc_id", "epoch", "source_weight", "block"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_small_dataframe(spark, [], SCHEMA)).rows.collect() == []


def test_rejects_budget_share_above_max_epochs():
    with pytest.raises(ValueError, match="budget_share"):
        MixTarget(budget_share=2, max_epochs=1)


def test_sample_token_shares_match_source_weights(spark, sample_dir):
    mixed_pdf = queries.temperature_mixture(spark, sample_dir).toPandas()
    sources = mixed_pdf.groupby("source").agg(
        {"n_tokens": "sum", "source_weight": "first"}
    )
    assert sources.source_weight.sum() == pytest.approx(1)
    shares = sources.n_tokens / sources.n_tokens.sum()
    assert (shares - sources.source_weight).abs().sum() < 0.05
