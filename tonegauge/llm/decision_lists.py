"""Decision lists learned by sequential covering, using only DataFrame operations.

Each rule is grown on two thirds of the rows by information gain, and pruned on the holdout third.
The rows it covers are then removed and the next rule is learned from the rest. Every step is one
aggregation over all remaining rows, which returns a fixed-size histogram.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.operators.sizing import materialize_with_size

# Thresholds lie on a geometric grid from 2^-16 to 2^32, with this many steps per doubling.
_GRID_STEPS = 8
_LOWEST_BIN = -16 * _GRID_STEPS
_HIGHEST_BIN = 32 * _GRID_STEPS

# The four row categories, as (is in the holdout set, is positive).
_GROW_HIT = (False, True)
_GROW_MISS = (False, False)
_PRUNE_HIT = (True, True)
_PRUNE_MISS = (True, False)


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature >= threshold``, or ``feature < threshold`` if not ``at_least``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        """Return the predicate as a boolean column. Null feature values are treated as 0."""
        value = zeroifnull(col(self.feature))
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction, with its coverage and precision on labelled rows no earlier rule matched."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def column(self) -> Column:
        """Return a boolean column that is true when all conditions hold."""
        return reduce(and_, (condition.column() for condition in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each of which classifies matching rows as positive."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression giving the first matching rule's text, or null if none match."""
        case = when(lit(False), lit(""))
        for rule in self.rules:
            case = case.when(rule.column(), lit(str(rule)))
        return case


@dataclass(frozen=True)
class StoppingCriteria:
    """Limits that stop learning at ``max_rules`` or when coverage or precision is too low."""

    max_rules: int = 12
    max_conditions: int = 4
    min_precision: float = 0.8
    min_covered: int = 3

    def accepts(self, rule: Rule) -> bool:
        """Return whether a rule meets the minimum coverage and precision."""
        return rule.covered >= self.min_covered and rule.precision >= self.min_precision


def learn_decision_list(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    split_key: Column,
    criteria: StoppingCriteria = StoppingCriteria(),
) -> DecisionList:
    """Learn rules over the non-negative ``features`` that predict where ``target`` is true.

    A hash of ``split_key`` assigns each row to the growing or holdout set. Rows with a null target
    are dropped; all others count, including duplicates. Gain ties go to the earlier feature. The
    list is empty unless both classes are present.
    """
    is_holdout = pmod(xxhash64(split_key), lit(3)) == 0
    category = struct(is_holdout.alias("held_back"), target.alias("target"))
    examples = df.filter(target.isNotNull()).select(*features, category.alias("_kind"))
    remaining = materialize_with_size(examples).table
    rules = []
    while len(rules) < criteria.max_rules:
        rule = _prune_rule(_grow_rule(remaining, features, criteria.max_conditions))
        if rule is None or not criteria.accepts(rule):
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.column())
    return DecisionList(tuple(rules))


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> list[tuple[Condition, Counter]]:
    """Greedily add conditions until only positives remain, returning each with its coverage."""
    steps: list[tuple[Condition, Counter]] = []
    while len(steps) < max_conditions and (not steps or steps[-1][1][_GROW_MISS]):
        splits = _candidate_splits(_compute_histograms(df, features))
        score, condition, covered = max(
            splits, key=lambda split: split[0], default=((0, 0), None, None)
        )
        if score[0] <= 0:
            break
        steps.append((condition, covered))
        df = df.filter(condition.column())
    return steps


def _prune_rule(steps: list[tuple[Condition, Counter]]) -> Rule | None:
    """Drop trailing conditions that do not improve the score on the holdout set."""
    if not steps:
        return None

    def score_prefix(length: int) -> tuple[int, int, int]:
        covered = steps[length - 1][1]
        holdout_score = covered[_PRUNE_HIT] - covered[_PRUNE_MISS]
        return holdout_score, covered[_GROW_HIT] - covered[_GROW_MISS], -length

    length = max(range(1, len(steps) + 1), key=score_prefix)
    covered = steps[length - 1][1]
    if covered[_PRUNE_MISS] > covered[_PRUNE_HIT]:
        return None
    precision = (covered[_GROW_HIT] + covered[_PRUNE_HIT]) / covered.total()
    return Rule(
        tuple(condition for condition, _ in steps[:length]), covered.total(), precision
    )


def _compute_histograms(
    df: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, Counter]]:
    """Count the rows in each category, per feature and grid bin."""
    values = array(*[col(name).cast("double") for name in features])
    scaled = floor(log2("value") * _GRID_STEPS)
    grid_bin = least(greatest(scaled, lit(_LOWEST_BIN)), lit(_HIGHEST_BIN))
    exploded = df.select("_kind", posexplode(values).alias("feature", "value"))
    histograms = {name: defaultdict(Counter) for name in features}
    for feature_idx, bin_idx, category, count in (
        exploded.groupBy("feature", grid_bin, "_kind").count().collect()
    ):
        histograms[features[feature_idx]][bin_idx][tuple(category)] = count
    return histograms


def _candidate_splits(histograms: dict[str, dict[int, Counter]]) -> Iterator[tuple]:
    """Yield ((gain, gap width), condition, counts) for both sides of each gap between used bins."""
    for feature, bins in histograms.items():
        totals = sum(bins.values(), Counter())
        below = Counter()
        for lower, upper in pairwise(sorted(bins)):
            below = below + bins[lower]
            threshold = 2 ** ((lower + 1 + upper) // 2 / _GRID_STEPS)
            for at_least, covered in ((True, totals - below), (False, below)):
                gain = _information_gain(totals, covered)
                yield (gain, upper - lower), Condition(
                    feature, at_least, threshold
                ), covered


def _information_gain(before: Counter, after: Counter) -> float:
    """Return the FOIL gain: the positives still covered, times the increase in log2 precision."""
    if not after[_GROW_HIT]:
        return 0.0
    old_precision, new_precision = (
        counts[_GROW_HIT] / (counts[_GROW_HIT] + counts[_GROW_MISS])
        for counts in (before, after)
    )
    return after[_GROW_HIT] * math.log2(new_precision / old_precision)
