"""Shared storage for intermediate results.

Data that must survive executor loss is stored under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tonegauge.errors import LocationError
from tonegauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if unset.

    The setting is optional only in local mode, which falls back to a temporary folder that Spark
    deletes when the session ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = f"{SparkFiles.getRootDirectory()}/tonegauge"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` or the shared folder; delete it on exit."""
    folder = f"{parent or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def claim_folder(spark: SparkSession, folder: str, job_identity: str) -> None:
    """Write a marker file that reserves ``folder`` for runs with the same ``job_identity``.

    Raises ``LocationError`` if the folder is not empty and has no matching marker.
    """
    marker_path = (
        f"{folder}/_CLAIMED_{hashlib.sha256(job_identity.encode()).hexdigest()[:16]}"
    )
    if files.exists(spark, marker_path):
        return
    if not files.is_empty(spark, folder):
        raise LocationError(
            f"{folder} was written with other rows or settings than {job_identity}"
        )
    files.touch(spark, marker_path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
