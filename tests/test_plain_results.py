"""Compare queries to Python references that share no logic or constants with the library or its SQL."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import read_rows
from tonegauge.operators import summaries
from tonegauge.plans import performers, scores, themes
from tonegauge.sources.tables import create_small_dataframe

GIVEN = "survey_score"
SUPPLIED = "sentiment_score"
PREDICTED = "predicted_sentiment_score"
SCORE_PAIRS = {
    "cs_is": (GIVEN, SUPPLIED),
    "cs_ps": (GIVEN, PREDICTED),
    "is_ps": (SUPPLIED, PREDICTED),
}


@pytest.fixture(scope="module")
def scored(sample_dir):
    return read_rows(sample_dir, "scored_feedback")


def read_stop_words(data_dir, list_name):
    return {
        row["word"]
        for row in read_rows(data_dir, "stop_words")
        if row["list_name"] == list_name
    }


def reference_top_terms(counts, k):
    """Return (term, count, rank, weight) for the k most frequent terms."""
    top_terms = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]
    return [
        (term, count, rank, count / top_terms[0][1])
        for rank, (term, count) in enumerate(top_terms, 1)
    ]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_top_terms(spark, sample_dir, scored):
    stop_words = read_stop_words(sample_dir, "terms")
    counts = defaultdict(Counter)
    for row in scored:
        if row[PREDICTED] != 3:
            terms = re.findall(r"\w\w+", row["expanded_comment"].lower())
            counts["negative" if row[PREDICTED] < 3 else "positive"].update(
                term for term in terms if term not in stop_words
            )
    expected = [
        (segment, *entry)
        for segment in counts
        for entry in reference_top_terms(counts[segment], 20)
    ]
    actual_df = themes.top_terms_by_sentiment(spark, sample_dir)
    assert rows(
        actual_df, "segment", "term", "occurrences", "place", "weight"
    ) == sorted(expected)


def test_ngram_weights(spark, sample_dir, scored):
    counts = defaultdict(Counter)
    for row, n in product(scored, (1, 2, 3)):
        gap = row[GIVEN] - row[PREDICTED]
        terms = re.findall(r"\w\w+", row["expanded_comment"].lower())
        if abs(gap) in (3, 4):
            ngrams = (
                " ".join(terms[start : start + n])
                for start in range(len(terms) - n + 1)
            )
            counts["rating_kinder" if gap > 0 else "rating_harsher", n].update(ngrams)
    expected = [
        (*group_key, *entry)
        for group_key in counts
        for entry in reference_top_terms(counts[group_key], 200)
    ]
    actual_df = themes.gap_ngram_weights(spark, sample_dir)
    assert rows(
        actual_df, "gap_group", "n", "ngram", "occurrences", "place", "weight"
    ) == sorted(expected)


def merge_plural_counts(counts):
    def singularize(term):
        is_plural = (
            term.endswith("s") and not term.endswith("ss") and term[:-1] in counts
        )
        return term[:-1] if is_plural else term

    merged = Counter()
    for term, count in counts.items():
        merged[singularize(term)] += count
    return merged, singularize


def count_key_terms(texts, stop_words):
    def log_likelihood(k, n):
        return k * math.log(max(k / n, 1e-10)) + (n - k) * math.log(
            max(1 - k / n, 1e-10)
        )

    unigrams, bigrams = Counter(), Counter()
    for text in texts:
        tokens = (
            token.lstrip("'").removesuffix("'s")
            for token in re.findall(r"[\w']+", text.lower())
        )
        tokens = [word for word in tokens if word and not word.isnumeric()]
        unigrams.update(word for word in tokens if word not in stop_words)
        bigrams.update(
            " ".join(pair) for pair in pairwise(tokens) if stop_words.isdisjoint(pair)
        )
    unigrams, singularize = merge_plural_counts(unigrams)
    term_counts = unigrams.copy()
    total = unigrams.total()
    for phrase, k in merge_plural_counts(bigrams)[0].items():
        phrase_words = [singularize(word) for word in phrase.split(" ")]
        a, b = (unigrams[word] for word in phrase_words)
        if (
            2
            * (
                log_likelihood(k, a)
                + log_likelihood(b - k, total - a)
                - log_likelihood(b, total)
            )
            > 30
        ):
            term_counts[phrase] = k
            term_counts.subtract(phrase_words * k)
    return +term_counts


def test_key_phrases(spark, large_dir):
    texts_by_gap = defaultdict(list)
    stop_words = read_stop_words(large_dir, "cloud")
    for row in read_rows(large_dir, "scored_feedback"):
        texts_by_gap[row[GIVEN] - row[PREDICTED]].append(row["expanded_comment"])
    expected = [
        (gap, " " in entry[0], *entry)
        for gap in (-4, -3, 3, 4)
        for entry in reference_top_terms(
            count_key_terms(texts_by_gap[gap], stop_words), 200
        )
    ]
    assert any(entry[1] for entry in expected)
    actual_df = themes.gap_key_phrases(spark, large_dir)
    assert rows(
        actual_df, "gap", "is_phrase", "term", "occurrences", "place", "weight"
    ) == sorted(expected)


def test_correlations(spark, sample_dir, scored):
    actual = scores.score_correlations(spark, sample_dir).collect()
    assert len(actual) == 16
    for cell in actual:
        pairs = [(row[cell[0]], row[cell[1]]) for row in scored]
        finite_pairs = [
            pair for pair in pairs if None not in pair and math.isfinite(sum(pair))
        ]
        assert cell.correlation == pytest.approx(
            statistics.correlation(*zip(*finite_pairs))
        )


def test_pair_counts(spark, sample_dir, scored):
    actual_df = scores.score_pair_counts(spark, sample_dir)
    for name, (left_col, right_col) in zip(
        ("is_cs", "ps_cs", "ps_is"), SCORE_PAIRS.values()
    ):
        pair_counts = Counter((row[left_col], row[right_col]) for row in scored)
        expected = sorted(
            (row["id"], pair_counts[row[left_col], row[right_col]]) for row in scored
        )
        assert rows(actual_df, "id", f"count_{name}") == expected


def test_agent_median_split_manager_flag_ranking_and_cumulative_share(
    spark, sample_dir, scored
):
    ratings = defaultdict(list)
    managers = {row["team_manager"] for row in scored}
    for row in scored:
        ratings[row["agent_username"]].append(row[PREDICTED])
    means = {
        agent: Fraction(sum(values), len(values)) for agent, values in ratings.items()
    }
    median = statistics.median(means.values())
    median_split_df = performers.median_split_performers(spark, sample_dir).filter(
        "entity_kind = 'agent'"
    )
    expected = [
        (a, "high" if m > median else "low", a in managers)
        for a, m in means.items()
        if m != median
    ]
    assert any(entry[2] for entry in expected)
    assert rows(median_split_df, "entity", "half", "is_team_manager") == sorted(
        expected
    )

    agents_ascending = sorted(means, key=lambda agent: (means[agent], agent))
    top_agents = sorted(means, key=lambda agent: (-means[agent], agent))[:10]
    top_bottom_df = performers.top_bottom_performers(spark, sample_dir).filter(
        "entity_kind = 'agent'"
    )
    assert rows(top_bottom_df, "place", "entity") == sorted(
        [*enumerate(top_agents, 1), *enumerate(agents_ascending[:10], 1)]
    )

    shares_df = performers.cumulative_score_share(spark, sample_dir).filter(
        "entity_kind = 'agent'"
    )
    running_totals = np.cumsum([float(means[agent]) for agent in agents_ascending])
    actual = dict(rows(shares_df, "entity", "cumulative_share"))
    assert actual == pytest.approx(
        dict(zip(agents_ascending, running_totals / running_totals[-1]))
    )


def test_unpivoted_scores_and_discrepancies(spark, sample_dir, scored):
    unpivoted_rows = [
        (row["id"], name, row[name])
        for row in scored
        for name in (GIVEN, SUPPLIED, PREDICTED)
    ]
    assert rows(scores.scores_long(spark, sample_dir), "*") == sorted(unpivoted_rows)
    gaps = [(row["id"], row[GIVEN] - row[PREDICTED]) for row in scored]
    actual_df = scores.discrepancy_responses(spark, sample_dir)
    assert rows(actual_df, "id", "gap") == sorted(
        entry for entry in gaps if abs(entry[1]) in (3, 4)
    )


def test_absolute_gaps(spark, sample_dir, scored):
    actual = {
        row.gap_name[-5:]: row[1:]
        for row in scores.absolute_gap_summary(spark, sample_dir).collect()
    }
    for name, (left_col, right_col) in zip(
        ("is_cs", "ps_cs", "ps_is"), SCORE_PAIRS.values()
    ):
        gaps = [abs(row[left_col] - row[right_col]) for row in scored]
        expected = (
            len(gaps),
            statistics.mean(gaps),
            statistics.stdev(gaps),
            min(gaps),
            max(gaps),
        )
        assert actual[name] == pytest.approx(expected)


@pytest.mark.parametrize("name", ["cs_ps", "is_ps"])
def test_density(spark, sample_dir, scored, name):
    gaps = np.array([row[SCORE_PAIRS[name][0]] - row[PREDICTED] for row in scored])
    bandwidth = gaps.std(ddof=1) * len(gaps) ** -0.2
    grid = np.linspace(gaps.min(), gaps.max(), 200)
    distances = (grid[:, None] - gaps) / bandwidth
    kernels = np.exp(-(distances**2) / 2) / (bandwidth * math.sqrt(2 * math.pi))
    density_df = scores.gap_density(spark, sample_dir).filter(f"gap_name = '{name}'")
    assert [row.density for row in sorted(density_df.collect())] == pytest.approx(
        kernels.mean(axis=1)
    )


def test_means_of_extreme_scores_do_not_overflow(spark):
    df = create_small_dataframe(
        spark, [(2**63 - 1, 9 * 10**13), (2**63 - 1, 9 * 10**13 + 1)], "a long, b long"
    )
    means_df = summaries.mean_std_table(df, ["a", "b"])
    assert rows(means_df, "mean_score") == [(9 * 10**13 + 0.5,), (2.0**63,)]
