"""Size statistics for intermediate tables, used to choose downstream execution strategies."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import AtomicType, StringType, StructField

from tonegauge.limits import MAX_BROADCAST_BYTES, ROWS_PER_TASK
from tonegauge.sources.workspace import materialize

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedTable:
    """A table that is cheap to re-read, with upper bounds on its size."""

    table: DataFrame
    rows: int
    total_bytes: int
    widest_row_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.total_bytes <= MAX_BROADCAST_BYTES.value(self.table.sparkSession)

    @property
    def tasks(self) -> int:
        """The number of tasks needed for the row count."""
        return max(
            1, math.ceil(self.rows / ROWS_PER_TASK.value(self.table.sparkSession))
        )

    def reduced_to(self, table: DataFrame) -> SizedTable:
        """Reuse these size bounds for a filtered or aggregated version of this table."""
        return replace(self, table=table)


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize ``df`` to shared storage, collecting size statistics in the same pass.

    The result is coalesced to no more partitions than its row count requires, which avoids
    downstream shuffles for small tables.
    """
    row_bytes = F.expr(" + ".join(_field_bytes(field) for field in df.schema))
    observation = Observation()
    metrics = {
        "rows": count("*"),
        "total": F.sum(row_bytes),
        "widest": F.max(row_bytes),
    }
    table = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    stats = observation.get
    sized = SizedTable(table, *(stats[name] or 0 for name in metrics))
    return sized.reduced_to(table.coalesce(sized.tasks))


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        value_sql = f"`{field.name}`"
    elif isinstance(field.dataType, AtomicType):
        value_sql = "''"
    else:
        value_sql = f"to_json(`{field.name}`)"
    return f"zeroifnull(octet_length({value_sql})) + {_BYTES_PER_FIELD}L"
