"""Order-preserving mapping of tokens through a lookup table.

Used for abbreviations, stop words, lemmas, polarities and vocabulary ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from tonegauge.errors import DataQualityError
from tonegauge.functions.arrays import bind_once
from tonegauge.limits import MAX_INLINE_ENTRIES
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

CombineFn = Callable[[Column, Column], Column]

_ENTRIES_PER_MAP = 4
_USUAL_ENTRY_BYTES = 128
# Spark's JSON parser rejects keys much longer than this.
_LONGEST_ENTRY_BYTES = 32 * 1024
_INLINE_BYTES = 2 * 1024 * 1024


class TokenLookup:
    """A token-to-value lookup table. Duplicate rows are allowed; conflicting values are an error.

    A table within the inline limits is embedded in the query plan as a literal, so the lookup is
    a projection with no shuffle, Python UDF or skew. A larger table is joined to the exploded
    tokens, which are then collected back into one array per row. The table is read on first use.
    """

    def __init__(self, table: DataFrame, word: str, value: Column) -> None:
        entries = table.select(col(word).alias("token"), value.alias("value"))
        self._entries = entries.filter("token IS NOT NULL")

    @property
    def words(self) -> DataFrame:
        """The distinct lookup keys, in a ``token`` column."""
        return self._entries.select("token").distinct()

    @property
    def needs_join(self) -> bool:
        """Whether the table exceeds the inline limits."""
        return self._inline_finder is None

    def paired_with(self, other: TokenLookup) -> TokenLookup:
        """Full outer join two lookups into one whose values are ``(first, second)`` structs."""
        left_df = self._entries.distinct().toDF("token", "first")
        right_df = other._entries.distinct().toDF("token", "second")
        joined_df = left_df.join(right_df, "token", "full")
        return TokenLookup(joined_df, "token", struct("first", "second"))

    def map_tokens(
        self,
        df: DataFrame,
        tokens: Column,
        output: str,
        combine: CombineFn = lambda _, value: value,
    ) -> DataFrame:
        """Add an array column ``output`` with ``combine(token, value)`` for each of ``tokens``.

        Tokens missing from the table have a null value.
        """
        lookup = self._inline_finder
        if lookup is None:
            return self._map_by_join(df, tokens, output, combine)
        return df.withColumn(
            output, transform(tokens, lambda token: combine(token, lookup(token)))
        )

    def map_token_groups(
        self, df: DataFrame, groups: Column, output: str, combine: CombineFn
    ) -> DataFrame:
        """Like ``map_tokens``, for an array of token arrays such as the sentences of a text."""
        lookup = self._inline_finder
        if lookup is not None:

            def map_group(tokens: Column) -> Column:
                return transform(tokens, lambda token: combine(token, lookup(token)))

            return df.withColumn(output, transform(groups, map_group))

        def unflatten(offsets: Column) -> Column:
            return transform(
                "_groups",
                lambda tokens, i: F.slice(output, offsets[i], array_size(tokens)),
            )

        def append_offset(offsets: Column, tokens: Column) -> Column:
            return array_append(offsets, element_at(offsets, -1) + array_size(tokens))

        offsets = aggregate("_groups", array(lit(1)), append_offset)
        nested_df = df.withColumn("_groups", groups)
        flat_df = self._map_by_join(nested_df, flatten("_groups"), output, combine)
        return flat_df.withColumn(output, bind_once(offsets, unflatten)).drop("_groups")

    @cached_property
    def _inline_finder(self) -> Callable[[Column], Column] | None:
        """A function from token to value, or ``None`` if the table is too large to inline.

        Spark map lookups are linear scans, so the entries are hash-bucketed into many small
        maps and each lookup scans only one bucket.
        """
        entries = self._fetch_if_small()
        if entries is None:
            values_per_token = self._entries.distinct().groupBy("token").count()
            _require_unique_values(values_per_token.filter("count > 1").isEmpty())
            return None
        entries = entries.group_by(entries.column_names, use_threads=False).aggregate(
            []
        )
        _require_unique_values(len(entries["token"].unique()) == len(entries))

        buckets: list[list[str]] = [
            [] for _ in range(len(entries) // _ENTRIES_PER_MAP + 1)
        ]
        for token_hash, json in zip(
            entries["code"].to_pylist(), entries["json"].to_pylist()
        ):
            buckets[token_hash % len(buckets)].append(json[1:-1])
        maps_json = "[{" + "},{".join(",".join(bucket) for bucket in buckets) + "}]"
        maps_type = ArrayType(
            MapType(StringType(), self._entries.schema["value"].dataType)
        )
        maps = from_json(lit(maps_json), maps_type, {"mode": "FAILFAST"})
        num_buckets = len(buckets)
        return lambda token: try_element_at(
            get(maps, pmod(F.hash(token), num_buckets)), token
        )

    def _fetch_if_small(
        self, max_entry_bytes: int = _USUAL_ENTRY_BYTES
    ) -> pa.Table | None:
        """Collect the entries with their hashes and sizes, or return ``None`` if too large.

        Entries over ``max_entry_bytes`` are fetched only once the total size is known to fit.
        """
        limit = MAX_INLINE_ENTRIES.value(self._entries.sparkSession)
        text_exprs = [
            f"if(size <= {max_entry_bytes}, {name}, NULL) AS {name}"
            for name in ("token", "json")
        ]
        entries = (
            self._entries.limit(limit + 1)
            .selectExpr("token", "to_json(map(token, value)) AS json")
            .withColumn("size", octet_length("json"))
            .selectExpr("hash(token) AS code", "size", *text_exprs)
            .toArrow()
        )
        sizes = entries["size"].to_numpy()
        largest_size = sizes.max(initial=0)
        if (
            len(entries) > limit
            or sizes.sum() > _INLINE_BYTES
            or largest_size > _LONGEST_ENTRY_BYTES
        ):
            return None
        return (
            entries
            if largest_size <= max_entry_bytes
            else self._fetch_if_small(_LONGEST_ENTRY_BYTES)
        )

    def _map_by_join(
        self, df: DataFrame, tokens: Column, output: str, combine: CombineFn
    ) -> DataFrame:
        # Response ids are not unique, so add a surrogate key and materialize it to keep it stable.
        keyed_df = materialize(
            df.withColumns({"_row": monotonically_increasing_id(), "_tokens": tokens})
        )
        exploded_df = keyed_df.select(
            "_row", posexplode("_tokens").alias("position", "token")
        )
        lookup_df = (
            exploded_df.groupBy("token")
            .count()
            .join(self._entries.distinct(), "token", "left")
        )
        sorted_entries = sort_array(collect_list(struct("position", "value")))
        values_df = (
            join_totals(
                exploded_df, materialize_with_size(lookup_df), ["token"], weight="count"
            )
            .groupBy("_row")
            .agg(sorted_entries["value"].alias("_values"))
        )
        combined = zip_with("_tokens", coalesce("_values", array()), combine)
        return (
            keyed_df.join(values_df, "_row", "left")
            .withColumn(output, combined)
            .drop("_row", "_tokens", "_values")
        )


def _require_unique_values(is_unique: bool) -> None:
    if not is_unique:
        raise DataQualityError("a word table gives a word two different values")
