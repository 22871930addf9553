"""Register job output tables in the session catalog.

Each is registered as an external table over one version's directory, so it can be queried with
plain SQL and the catalog never deletes its data. Versions are stored under the database location.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tonegauge.errors import LocationError


def full_name(spark: SparkSession, name: str) -> str:
    """Return the fully qualified, lowercase ``catalog.database.table`` name."""
    defaults = [spark.catalog.currentCatalog(), spark.catalog.currentDatabase()]
    parts = name.split(".")
    return ".".join([*defaults[: 3 - len(parts)], *parts]).lower()


def versions_location(spark: SparkSession, name: str) -> str:
    """Return the path where a catalog table's versions are stored."""
    database, _, table = full_name(spark, name).rpartition(".")
    if not spark.catalog.databaseExists(database):
        raise LocationError(f"the database of {name} does not exist")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}.versions"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at ``folder`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION {_quote_literal(folder)}",
        [name],
    )


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    fmt: str,
    schema: StructType,
    options: Mapping[str, str],
) -> None:
    """Register ``name`` as an external table over ``folder``, replacing any existing definition.

    If the format and schema are unchanged, a single catalog update sets the new location. Otherwise
    the table is recreated and is briefly missing from the catalog. In both cases the session's
    cache for the table is invalidated.
    """
    catalog = spark.catalog
    description = (
        f"{fmt} table, layout {hashlib.sha256(schema.json().encode()).hexdigest()[:16]}"
    )
    # A temporary view with the same name would shadow the table.
    catalog.dropTempView(name)
    existing = catalog.getTable(name) if catalog.tableExists(name) else None
    if existing and (existing.tableType, existing.description) == (
        "EXTERNAL",
        description,
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) SET LOCATION {_quote_literal(folder)}", [name]
        )
    else:
        if existing:
            _release_table_name(
                spark, name, existing.tableType, suffix=folder.rpartition("/")[2][:8]
            )
        catalog.createTable(name, folder, fmt, schema, description, **options)
    catalog.refreshTable(name)


def _release_table_name(
    spark: SparkSession, name: str, table_type: str, suffix: str
) -> None:
    """Drop a table or view. A managed table is renamed instead, since DROP deletes its data."""
    if table_type == "MANAGED":
        new_name = f"{full_name(spark, name).partition('.')[2]}_replaced_{suffix}"
        spark.catalog.uncacheTable(name)
        spark.sql("ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [name, new_name])
    else:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(?)", [name]
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
