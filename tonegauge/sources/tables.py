"""Read and atomically overwrite tables by catalog name or path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from tonegauge.errors import DataQualityError, FormatError, LocationError
from tonegauge.sources import files, names
from tonegauge.sources.versions import (
    SET_MARK,
    VERSIONS_FOLDER,
    Version,
    current_version,
    new_version,
    restore_version,
    version_path,
)
from tonegauge.sources.workspace import scratch_folder
from tonegauge.together import run_concurrently

DEFAULT_FORMAT = "parquet"
FILE_FORMATS = ("parquet", "orc", "json", "csv")

# Feedback comments can contain quotes, newlines and leading or trailing whitespace, and an empty
# string must stay distinct from null.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}

# Spark sends each Arrow batch of a large local table in a single task message, which must fit
# within the cluster's spark.rpc.message.maxSize.
_BATCH_BYTES = 8 * 1024 * 1024

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}")
_SET_MEMBER_NAME = re.compile(r"[^\W_][\w.-]*")

# Entries Spark writes under a table path: data files, markers, partition and staging directories.
_TABLE_ENTRY = re.compile(r"part-|\w+=|_|\.spark-staging")


def format_options(fmt: str) -> dict[str, str]:
    """Return the reader and writer options needed to round-trip text in ``fmt``."""
    return dict(_FORMAT_OPTIONS.get(fmt, {}))


def is_table_name(location: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Return whether ``location`` is a catalog table name. Use ``./name`` for a relative path."""
    suffixes = tuple(f".{suffix}" for suffix in (fmt, *FILE_FORMATS))
    return bool(_TABLE_NAME.fullmatch(location)) and not location.endswith(suffixes)


def require_columns(columns: Sequence[str], schema: StructType, location: str) -> None:
    """Raise on missing columns, which a file reader would silently fill with nulls."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise DataQualityError(f"{location} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, location: str) -> DataFrame:
    """Select the columns in ``schema``, casting and aliasing them to match it."""
    require_columns(df.columns, schema, location)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])


def read_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a catalog table, applying ``schema`` if given."""
    df = spark.table(name)
    return df if schema is None else conform_to_schema(df, schema, name)


def read_path(
    spark: SparkSession,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the table at ``path``, applying ``schema`` if given.

    For a table written by ``overwrite_table``, this reads the current version in its stored
    format. The DataFrame stays pinned to that version if the table is overwritten later.
    """
    if not (version := current_version(spark, path)):
        unversioned_df = _read_files(spark, path, fmt, schema)
        # Check again: the first versioned overwrite may have moved these files during listing.
        if not (version := current_version(spark, path)):
            return unversioned_df
    versioned_df = read_version(spark, version)
    return (
        versioned_df
        if schema is None
        else conform_to_schema(versioned_df, schema, path)
    )


def read_version(
    spark: SparkSession, version: Version, side_table: str | None = None
) -> DataFrame:
    """Read a specific table version, or one of the side tables committed with it."""
    folder = version.folder
    schema = version.notes.get("schema")
    if side_table:
        folder = side_table_path(folder, side_table)
        schema = version.notes.get("side_tables", {}).get(side_table)
    if schema is None:
        raise LocationError(
            f"{version.location} holds no table {side_table or 'of rows'}"
        )
    return _read_files(
        spark, folder, version.notes["format"], StructType.fromJson(schema)
    )


def side_table_path(folder: str, side_table: str) -> str:
    """Return a side table's path in a version directory, hidden from main table readers."""
    return f"{folder}/_side/{side_table}"


def get_current_table_version(spark: SparkSession, location: str) -> Version:
    """Return the current version of a table, given its catalog name or path."""
    version = current_version(spark, versions_location(spark, location))
    if version is None:
        raise LocationError(f"no job has stored a table at {location}")
    return version


def versions_location(
    spark: SparkSession, location: str, fmt: str = DEFAULT_FORMAT
) -> str:
    """Resolve a catalog name or path to the path where the table's versions are stored."""
    return (
        names.versions_location(spark, location)
        if is_table_name(location, fmt)
        else location
    )


def read_source(
    spark: SparkSession,
    location: str,
    fmt: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table by catalog name or path."""
    if is_table_name(location, fmt):
        return read_table(spark, location, schema)
    return read_path(spark, location, fmt, schema)


def require_supported_types(schema: StructType, fmt: str) -> None:
    """Raise on column types that ``fmt`` does not support, so that a job can fail fast."""
    nested_cols = [
        field.name for field in schema if not isinstance(field.dataType, AtomicType)
    ]
    if fmt == "csv" and nested_cols:
        raise FormatError(f"csv cannot hold the columns {', '.join(nested_cols)}")


def overwrite_table(
    df: DataFrame,
    location: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    verify: Callable[[DataFrame], None] | None = None,
    side_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Atomically overwrite a table's data and schema, and return the written table.

    ``location`` is a path or a catalog name. The data is written once, as a new version, and is
    committed together with its ``side_tables`` after ``verify`` passes. Until then, or if the write
    fails, readers see the complete previous table; ``df`` may even read from it. A path that
    contains anything other than a table is rejected.
    """
    spark = df.sparkSession
    side_dfs = dict(side_tables or {})
    for table_df in (df, *side_dfs.values()):
        require_supported_types(table_df.schema, fmt)
    path = versions_location(spark, location, fmt)
    unversioned_entries = _list_unversioned_entries(spark, path)

    with new_version(spark, path) as pending:
        write_files(df, pending.folder, fmt, partition_by)
        written_df = _read_files(spark, pending.folder, fmt, df.schema)
        if verify:
            verify(written_df)
        write_tasks = [
            partial(write_files, table_df, side_table_path(pending.folder, name), fmt)
            for name, table_df in side_dfs.items()
        ]
        run_concurrently(spark, *write_tasks)
        pending.notes = {
            "format": fmt,
            "schema": df.schema.jsonValue(),
            "side_tables": {
                name: table_df.schema.jsonValue() for name, table_df in side_dfs.items()
            },
        }

    _archive_unversioned_table(
        spark, path, unversioned_entries, f"before-{pending.name}"
    )
    if is_table_name(location, fmt):
        register_version(spark, location, pending.committed)
    return written_df


def overwrite_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    fmt: str = DEFAULT_FORMAT,
    verify: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite a set of tables at ``<folder>/<name>``, and return the written tables.

    The tables are built and written concurrently, then committed together after ``verify`` passes.
    Until then, or if the write fails, readers see all the previous tables, even if those were
    written individually. Other contents of ``folder`` are left untouched. It is rejected if it is
    itself a table, or if the overwrite would drop a table from its existing set.
    """
    _validate_table_set_location(spark, folder, list(builders))
    paths = [f"{folder}/{name}" for name in builders]
    unversioned_entries = [_list_unversioned_entries(spark, path) for path in paths]

    with new_version(spark, folder) as pending:

        def build_and_write(name: str) -> tuple[str, DataFrame]:
            df = builders[name]()
            require_supported_types(df.schema, fmt)
            write_files(df, f"{pending.folder}/{name}", fmt)
            return name, _read_files(spark, f"{pending.folder}/{name}", fmt, df.schema)

        written_dfs = dict(
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in builders]
            )
        )
        if verify:
            verify(written_dfs)
        pending.notes["tables"] = {
            name: {"format": fmt, "schema": df.schema.jsonValue()}
            for name, df in written_dfs.items()
        }
        # A set marker has no effect until a committed version pointer lists its table.
        for path in paths:
            if not files.has_entry(spark, path, SET_MARK):
                files.create_whole(spark, f"{path}/{SET_MARK}", "")

    for path, entries in zip(paths, unversioned_entries):
        _archive_unversioned_table(spark, path, entries, f"before-{pending.name}")
    return written_dfs


def restore_table(spark: SparkSession, location: str, version_number: int) -> Version:
    """Roll back a table or table set to ``version_number`` without copying data."""
    version = restore_version(spark, versions_location(spark, location), version_number)
    if is_table_name(location):
        register_version(spark, location, version)
    return version


def register_version(spark: SparkSession, name: str, version: Version) -> None:
    """Register a table version in the catalog under ``name``."""
    fmt = version.notes["format"]
    schema = StructType.fromJson(version.notes["schema"])
    folder = files.qualified(spark, version.folder)
    names.register_table(
        spark, name, folder, fmt, schema.toNullable(), format_options(fmt)
    )


def write_files(
    df: DataFrame,
    folder: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
) -> None:
    """Write unversioned files to a directory owned by the job.

    Output left by an interrupted attempt is moved to a sibling directory that readers ignore.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        parent = files.qualified(spark, folder).rpartition("/")[0]
        files.rename(spark, folder, f"{parent}/_stopped-{uuid.uuid4().hex}")
    df.write.format(fmt).partitionBy(*partition_by).options(**format_options(fmt)).save(
        folder
    )


def create_table(df: DataFrame, path: str) -> None:
    """Atomically create an unversioned Parquet table at ``path``."""
    spark = df.sparkSession
    parent = files.qualified(spark, path).rpartition("/")[0]
    # The underscore prefix hides the staging directory from readers of the parent directory.
    with scratch_folder(spark, "_staged", parent) as staging_dir:
        df.write.parquet(f"{staging_dir}/rows")
        files.rename(spark, f"{staging_dir}/rows", path)


def write_once(
    spark: SparkSession,
    path: str,
    schema: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the Parquet table at ``path``, first writing ``build()`` if missing or incomplete."""
    if not files.is_write_complete(spark, path):
        write_files(build(), path, partition_by=partition_by)
    return spark.read.schema(schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, such as metrics, settings or weights.

    Uses Arrow to avoid starting a Python worker.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    if arrow_table.nbytes > _BATCH_BYTES:
        rows_per_batch = max(1, len(arrow_table) * _BATCH_BYTES // arrow_table.nbytes)
        arrow_table = pa.Table.from_batches(arrow_table.to_batches(rows_per_batch))
    return spark.createDataFrame(arrow_table, spark_schema)


def _read_files(
    spark: SparkSession, path: str, fmt: str, schema: StructType | None
) -> DataFrame:
    reader = spark.read.format(fmt).options(**format_options(fmt))
    if schema is None:
        return reader.load(path)
    if fmt in ("parquet", "orc", "json"):
        df = reader.schema(schema).load(path)
        # Partition discovery appends the partition columns.
        return df if df.columns == schema.names else df.select(schema.names)
    # CSV would apply the schema by position, and table formats reject user-specified schemas.
    return conform_to_schema(reader.load(path), schema, path)


def _validate_table_set_location(
    spark: SparkSession, folder: str, table_names: Sequence[str]
) -> None:
    if not all(map(_SET_MEMBER_NAME.fullmatch, table_names)):
        raise ValueError(
            f"the tables of a set need plain names, not {', '.join(table_names)}"
        )
    version = current_version(spark, folder)
    is_unversioned_table = files.is_file(spark, folder) or files.is_write_complete(
        spark, folder
    )
    if is_unversioned_table or (version and "tables" not in version.notes):
        raise LocationError(f"{folder} holds something other than a set of tables")
    if version and (
        omitted_tables := sorted(set(version.notes["tables"]) - set(table_names))
    ):
        raise LocationError(
            f"{folder} holds another set, with the tables {', '.join(omitted_tables)}"
        )


def _list_unversioned_entries(spark: SparkSession, path: str) -> list[str]:
    """List the entries of an externally written table at ``path``. Raise on non-table content."""
    if files.is_file(spark, path):
        raise LocationError(f"{path} is a single file; a table needs a folder")
    reserved_names = (VERSIONS_FOLDER, SET_MARK)
    entries = [
        name
        for name in files.list_entry_names(spark, path)
        if name not in reserved_names
    ]
    # Saved models and ledgers are also versioned, but their version metadata has no schema.
    version = current_version(spark, path)
    if not all(map(_TABLE_ENTRY.match, entries)) or (
        version and "schema" not in version.notes
    ):
        raise LocationError(f"{path} holds something other than a table")
    return entries


def _archive_unversioned_table(
    spark: SparkSession, path: str, entries: Sequence[str], archive_name: str
) -> None:
    """Move a replaced unversioned table under ``_versions`` so no tool reads it as current."""
    if entries:
        fs, archive_dir = files.resolve_path(spark, version_path(path, archive_name))
        fs.mkdirs(archive_dir)
    for entry in entries:
        files.rename(
            spark, f"{path}/{entry}", version_path(path, f"{archive_name}/{entry}")
        )
