"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def element_counts(items: Column) -> Column:
    """Count each distinct element, returning ``(item, count)`` structs in ascending item order."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_items,
                lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
            )
        )
        return bind_once(
            run_ends,
            lambda end_indices: transform(
                end_indices,
                lambda end, run_index: struct(
                    get(sorted_items, end).alias("item"),
                    (end - coalesce(get(end_indices, run_index - 1), lit(-1))).alias(
                        "count"
                    ),
                ),
            ),
        )

    return bind_once(sort_array(items), run_length_encode)


def ngrams(tokens: Column, n: int) -> Column:
    """Return the space-joined n-grams of ``tokens``. An n-gram containing a null token is null."""
    if n == 1:
        return tokens

    def build_ngram(words: Column, start: Column) -> Column:
        parts = [get(words, start)]
        for offset in range(1, n):
            parts += [lit(" "), get(words, start + offset)]
        return concat(*parts)

    return bind_once(
        tokens,
        lambda words: transform(
            F.slice(words, n, array_size(words)),
            lambda _, start: build_ngram(words, start),
        ),
    )


def last_elements(items: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.slice(items, greatest(array_size(items) - length + 1, lit(1)), length)


def pad_ids(ids: Column, length: int) -> Column:
    """Return the last ``length`` IDs, left-padded with zeros if the array is shorter."""
    return F.slice(concat(array_repeat(lit(0), length), ids), -length, length)
