"""Size limits, most of which select between an operator's small-table and large-table plans.

They never affect results. Each is a Spark config that can be tuned per cluster with ``--conf``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session config and its default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of word table entries that can be inlined in the query plan sent to tasks.
MAX_INLINE_ENTRIES = Limit("spark.tonegauge.inlineEntries", 50_000)

# Maximum measured size, in bytes, of a table that can be broadcast.
MAX_BROADCAST_BYTES = Limit("spark.tonegauge.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of aggregated rows that a single task can hold, for example when ranking.
ROWS_PER_TASK = Limit("spark.tonegauge.rowsPerTask", 200_000)

# Maximum filter weights in a saved CNN. Every task needs them all, so larger models are rejected.
MAX_FILTER_WEIGHTS = Limit("spark.tonegauge.filterWeights", 2**26)
