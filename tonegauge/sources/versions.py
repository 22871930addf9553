"""Atomic overwrites using immutable versions and pointer files.

Each version is written once to its own immutable directory. It is committed by creating a small
numbered pointer file, and readers resolve the highest-numbered pointer. This gives readers snapshot
isolation, and a writer that fails at any step leaves at most an orphaned directory. Directories are
never renamed, because object stores cannot rename them atomically.

    <location>/_versions/1.json, 2.json, ...   pointer files, numbered consecutively
    <location>/_versions/<random name>/        data files of one version

Related tables form a table set and share their parent directory's pointers. Each table keeps its
own path, which contains only a marker file that redirects readers to the set.

    <location>/<table>/_IN_SET                     marker file
    <location>/_versions/<random name>/<table>/    the table's files in one version of the set
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from tonegauge.errors import ConflictError, LocationError
from tonegauge.sources import files

VERSIONS_FOLDER = "_versions"
SET_MARK = "_IN_SET"


@dataclass(frozen=True)
class Version:
    """A committed snapshot. ``needs`` lists the earlier version directories it still references."""

    location: str
    number: int
    name: str
    committed_at: str
    needs: list[str]
    notes: Mapping[str, Any]

    @property
    def folder(self) -> str:
        """The directory containing the files written by this version."""
        return version_path(self.location, self.name)


class PendingVersion:
    """An uncommitted version: its output directory and the metadata for its pointer file."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.name = uuid.uuid4().hex
        self.folder = version_path(location, self.name)
        self.needs: list[str] = []
        self.notes: dict[str, Any] = {}
        self.committed: Version | None = None
        self._system, self._own_folder = files.resolve_path(spark, self.folder)

    def discard(self) -> None:
        """Delete this pending version's directory."""
        self._system.delete(self._own_folder, True)


def version_path(location: str, name: str) -> str:
    """Return the path of a pointer file, version directory or nested entry under ``_versions``."""
    return f"{location.rstrip('/')}/{VERSIONS_FOLDER}/{name}"


def current_version(spark: SparkSession, location: str) -> Version | None:
    """Return the current version of ``location``, or ``None`` if none has been committed."""
    return find_set_member_version(spark, location) or _find_latest_version(
        spark, location
    )


def current_versions(
    spark: SparkSession, locations: Sequence[str]
) -> list[Version | None]:
    """Return a consistent snapshot of current versions, retrying until two reads in a row match."""
    snapshot = None
    while (
        latest := [current_version(spark, location) for location in locations]
    ) != snapshot:
        snapshot = latest
    return snapshot


def find_set_member_version(spark: SparkSession, location: str) -> Version | None:
    """Return a table's current version within its set, or ``None`` if not in a committed set."""
    if not files.has_entry(spark, location, SET_MARK):
        return None
    set_dir, _, table_name = files.qualified(spark, location).rpartition("/")
    set_version = _find_latest_version(spark, set_dir)
    metadata = (
        set_version.notes.get("tables", {}).get(table_name) if set_version else None
    )
    return (
        replace(set_version, name=f"{set_version.name}/{table_name}", notes=metadata)
        if metadata
        else None
    )


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the current version's data directory, or ``location`` itself if unversioned."""
    version = current_version(spark, location)
    return version.folder if version else location


def find_version(spark: SparkSession, location: str, number: int) -> Version:
    """Load a version by its 1-based version number."""
    if not files.exists(spark, _pointer_path(location, number)):
        raise LocationError(f"{location} has no version {number}")
    metadata = json.loads(files.read_text(spark, _pointer_path(location, number)))
    return Version(location, number, **metadata)


def history(spark: SparkSession, location: str) -> list[Version]:
    """Return all committed versions, oldest first."""
    version_numbers = range(1, _latest_version_number(spark, location) + 1)
    return [find_version(spark, location, number) for number in version_numbers]


@contextmanager
def new_version(
    spark: SparkSession, location: str, follows: int | None = None
) -> Iterator[PendingVersion]:
    """Yield a pending version, committing it on exit or discarding it if the block raises.

    Concurrent writes are last-writer-wins by default. For optimistic concurrency control, pass the
    number of the version the write is based on as ``follows`` (0 for none). ``ConflictError`` is
    then raised if another writer has committed since that version.
    """
    _reject_set_member(spark, location)
    pending = PendingVersion(spark, location)
    try:
        yield pending
    except BaseException:
        pending.discard()
        raise
    # Discard only on conflict: after any other commit error the pointer may already exist.
    try:
        pending.committed = _commit(spark, location, pending, follows)
    except ConflictError:
        pending.discard()
        raise


def restore_version(spark: SparkSession, location: str, number: int) -> Version:
    """Restore an earlier version by committing it under a new number, without copying data."""
    _reject_set_member(spark, location)
    target_version = find_version(spark, location, number)
    for name in (target_version.name, *target_version.needs):
        if not files.exists(spark, version_path(location, name)):
            raise LocationError(f"the files of version {number} of {location} are gone")
    return _commit(spark, location, target_version, follows=None)


def find_unused_folders(spark: SparkSession, location: str, keep: int = 2) -> list[str]:
    """Return directories not referenced by the last ``keep`` versions, for retention cleanup.

    The result includes uncommitted versions, so only call this when no writer is running.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    retained_versions = history(spark, location)[-keep:]
    referenced = {
        name for version in retained_versions for name in (version.name, *version.needs)
    }
    entries = files.list_entry_names(spark, version_path(location, ""))
    unreferenced = (
        name for name in entries if "." not in name and name not in referenced
    )
    return sorted(version_path(location, name) for name in unreferenced)


def _find_latest_version(spark: SparkSession, location: str) -> Version | None:
    number = _latest_version_number(spark, location)
    return find_version(spark, location, number) if number else None


def _reject_set_member(spark: SparkSession, location: str) -> None:
    if member_version := find_set_member_version(spark, location):
        raise LocationError(
            f"{location} changes only with the other tables of {member_version.location}"
        )


def _commit(
    spark: SparkSession,
    location: str,
    source: PendingVersion | Version,
    follows: int | None,
) -> Version:
    now = datetime.now(UTC).isoformat(timespec="seconds")
    metadata = {"name": source.name, "committed_at": now}
    metadata |= {"needs": source.needs, "notes": source.notes}
    while True:
        number = 1 + (
            _latest_version_number(spark, location) if follows is None else follows
        )
        if files.create_whole(
            spark, _pointer_path(location, number), json.dumps(metadata)
        ):
            return Version(location, number, **metadata)
        if follows is not None:
            raise ConflictError(
                f"another writer changed {location} meanwhile; run this again"
            )


def _latest_version_number(spark: SparkSession, location: str) -> int:
    """Return the latest version number, or 0 if there is none.

    Exponential search needs O(log n) existence checks and avoids a directory listing.
    """

    def is_pointer_missing(number: int) -> bool:
        return not files.exists(spark, _pointer_path(location, number))

    if files.is_file(spark, location):
        return 0
    upper_bound = 1
    while not is_pointer_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_pointer_missing
        )
        - 1
    )


def _pointer_path(location: str, number: int) -> str:
    return version_path(location, f"{number}.json")
