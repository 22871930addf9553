"""Resolve, read and validate the input tables of a job or query."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from tonegauge.errors import LocationError
from tonegauge.sources import files, tables
from tonegauge.sources.names import full_name
from tonegauge.sources.schemas import INPUT_SCHEMAS
from tonegauge.sources.versions import Version, current_folder, current_versions

# A file of up to this size may be a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# About two thousand responses.
_MIN_BYTES_PER_TASK = 96 * 1024
# By default a file stream skips files a week older than the newest, which would drop backfills.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Inputs:
    """Resolves input table locations and reads each table with its declared schema.

    A table's location defaults to ``<folder>/<name>.<fmt>``; ``locations`` can override it with
    another path or a catalog name. A supported file extension takes precedence over ``fmt``.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    fmt: str = tables.DEFAULT_FORMAT
    pins: Mapping[str, Version] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_tables = sorted(set(self.locations) - set(INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")

    @classmethod
    def of(cls, spark: SparkSession, source: Tables) -> Inputs:
        """Create ``Inputs`` from a directory path, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, source)

    def replacing(self, **locations: str) -> Inputs:
        """Return a copy with the given table locations overridden and their pins cleared."""
        pins = {
            name: version
            for name, version in self.pins.items()
            if name not in locations
        }
        return replace(self, locations={**self.locations, **locations}, pins=pins)

    def pinned(self, *names: str) -> Inputs:
        """Return a copy with the given tables pinned to a snapshot of their current versions.

        This stops sequential reads from mixing two versions of a table set. Catalog tables and
        unversioned files have no version pointer to pin, so they are read in their current state.
        """
        names_to_pin = [
            name
            for name in names
            if name not in self.pins and not self._in_catalog(name)
        ]
        snapshot = current_versions(
            self.spark, [self.location(name) for name in names_to_pin]
        )
        pins = {
            name: version for name, version in zip(names_to_pin, snapshot) if version
        }
        return replace(self, pins={**self.pins, **pins})

    def location(self, name: str) -> str:
        """Return the path or catalog name of a table."""
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise LocationError(f"no location is given for the input table {name}")
        return f"{str(self.folder).rstrip('/')}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._scan(name, INPUT_SCHEMAS[name])

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""
        return self._scan(name, None)

    def read_columns(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, cast to its types. No other columns are required."""
        source_df = self._scan(name, schema if self._format(name) == "json" else None)
        return tables.conform_to_schema(source_df, schema, self.location(name))

    def content_digest(self, *names: str) -> str:
        """Return a checksum of the tables' rows, independent of row order and file layout."""
        hash_dfs = [self.read(name).select(xxhash64(lit(name), "*")) for name in names]
        return _digest(hash_dfs)

    def version(self, *names: str) -> str:
        """Return a fingerprint for detecting changes to the given tables.

        Path-based tables are hashed by file metadata only; catalog tables by their rows.
        """

        def read_fingerprint_input(name: str) -> DataFrame:
            if self._in_catalog(name):
                return self.read(name)
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", "true"
            )
            return reader.load(self._files(name)).drop("content")

        return _digest(
            [
                read_fingerprint_input(name).select(xxhash64(lit(name), "*"))
                for name in names
            ]
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for CPU-heavy text processing, repartitioning across cores if needed."""
        return self.spread(name, self.read(name))

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition ``df`` if its source table has too few splits to use the available cores.

        Large tables and catalog tables are not shuffled.
        """
        if self._in_catalog(name):
            return df
        parallelism = self.spark.sparkContext.defaultParallelism
        num_splits = total_bytes = 0
        for file_size in files.data_file_sizes(self.spark, self._files(name)):
            num_splits += math.ceil(file_size / _ROW_GROUP_BYTES)
            total_bytes += file_size
            if 2 * num_splits > parallelism:
                return df
        num_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
        return df.repartition(num_partitions) if num_partitions > num_splits else df

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first, with no file age cutoff."""
        schema = INPUT_SCHEMAS[name]
        location = self.location(name).rstrip("/")
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._in_catalog(name):
            return tables.conform_to_schema(reader.table(location), schema, location)
        location = self._files(name).rstrip("/")
        if files.is_file(self.spark, location):
            # The file source only accepts a directory or a glob, so wrap the file name in a glob.
            parent, separator, file_name = location.rpartition("/")
            location = f"{parent}{separator}{{{file_name}}}"
        fmt = self._format(name)
        reader = reader.options(enforceSchema="false", **tables.format_options(fmt))
        return reader.format(fmt).schema(schema).load(location).selectExpr(schema.names)

    def check(self, *names: str, output: str) -> None:
        """Fail fast if an input table is missing required columns or overlaps ``output``."""
        self.protect(*names, output=output)
        for name in names:
            # JSON omits null fields, so its columns cannot be reliably inferred from the files.
            if self._format(name) != "json":
                columns = self.read_as_stored(name).columns
                tables.require_columns(
                    columns, INPUT_SCHEMAS[name], self.location(name)
                )

    def protect(self, *names: str, output: str) -> None:
        """Raise ``LocationError`` if ``output`` equals, contains or is inside a given table."""

        def normalize_location(location: str, fmt: str) -> str:
            qualify = (
                full_name if tables.is_table_name(location, fmt) else files.qualified
            )
            return qualify(self.spark, location).rstrip("/") + "/"

        # Jobs that write a table treat a bare name as a catalog name; others treat it as a path.
        output_dir = files.qualified(self.spark, output).rstrip("/") + "/"
        for target in {normalize_location(output, self.fmt), output_dir}:
            for name in names:
                source = normalize_location(self.location(name), self._format(name))
                if source.startswith(target) or target.startswith(source):
                    raise LocationError(
                        f"the output {output} overlaps the input table {name}"
                    )

    def _scan(self, name: str, schema: StructType | None) -> DataFrame:
        if name not in self.pins:
            return tables.read_source(
                self.spark, self.location(name), self._format(name), schema
            )
        pinned_df = tables.read_version(self.spark, self.pins[name])
        return (
            pinned_df
            if schema is None
            else tables.conform_to_schema(pinned_df, schema, self.location(name))
        )

    def _files(self, name: str) -> str:
        if name in self.pins:
            return self.pins[name].folder
        return current_folder(self.spark, self.location(name))

    def _in_catalog(self, name: str) -> bool:
        return tables.is_table_name(self.location(name), self._format(name))

    def _format(self, name: str) -> str:
        suffix = self.location(name).rstrip("/").rpartition(".")[2]
        return suffix if suffix in tables.FILE_FORMATS else self.fmt


# Input to a predefined query: a directory of tables, or ``Inputs`` with per-table locations.
Tables = str | Inputs


def _digest(hash_dfs: Sequence[DataFrame]) -> str:
    union_df = reduce(lambda acc, df: acc.union(df), hash_dfs).toDF("hash")
    row_count, hash_sum = union_df.agg(
        count("*"), F.sum(col("hash").cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"
