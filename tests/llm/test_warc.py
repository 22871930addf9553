"""Tests for WARC archives: lossless round trips, third-party conventions and corrupt files."""

from __future__ import annotations

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import get, struct

from tests.llm.corpus import by_id, with_conflicting_columns
from tonegauge.llm.captures import (
    archive_captures,
    assemble_transactions,
    resolve_revisits,
)
from tonegauge.llm.warc_files import header_value, read_records
from tonegauge.sources.tables import create_small_dataframe
from tonegauge.sources.workspace import materialize

SCHEMA = "capture_id long, url string, fetched_at timestamp, content_type string, payload binary"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
ALL_BYTE_VALUES = bytes(range(256))


def round_trip(spark, archive_dir, rows, **options):
    captures_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).repartition(2)
    archive_captures(captures_df, str(archive_dir), **options)
    transactions_df = assemble_transactions(
        with_conflicting_columns(read_records(spark, str(archive_dir)))
    )
    capture_id = header_value(get("metadata", 0)["fields"], "capture-id").cast("long")
    keyed_df = materialize(transactions_df.withColumn("capture_id", capture_id))
    return resolve_revisits(keyed_df, struct("capture_id", "response.payload"))


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path, request, plans):
    if plans:
        request.getfixturevalue(plans)
    header_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    payloads = [
        None,
        b"",
        b"s" * 99,
        b"s" * 99,
        b"t" * 100,
        header_like_payload,
        *[ALL_BYTE_VALUES] * 9,
        b"t" * 100,
    ]
    rows = [
        (n, f"http://a.example/{n}#top", NOON, "text/html", p)
        for n, p in enumerate(payloads)
    ]
    rows_by_id = by_id(round_trip(spark, tmp_path / "crawl", rows[::-1]), "capture_id")

    original_ids = {
        n: row.original.capture_id for n, row in rows_by_id.items() if row.original
    }
    assert original_ids == dict.fromkeys(range(7, 15), 6) | {15: 4}
    for capture_id, payload in enumerate(payloads):
        row = rows_by_id[capture_id]
        assert row.response.record_type == ("revisit" if row.original else "response")
        assert (row.original or row.response).payload == (payload or b"")
        assert not (row.original and row.response.payload)
        assert (row.target_uri, row.date.timestamp()) == (
            rows[capture_id][1],
            NOON.timestamp(),
        )
        assert row.request.http_head == f"GET /{capture_id} HTTP/1.1\r\nHost: a.example"


def test_writes_one_gzip_member_per_record_for_large_payload(spark, tmp_path):
    payload = ALL_BYTE_VALUES * 70_000
    rows = [(1, "http://a.example", NOON, None, payload)]
    (row,) = round_trip(spark, tmp_path / "crawl", rows).collect()
    assert row.response.payload == payload
    data, records = (
        b"".join(path.read_bytes() for path in tmp_path.glob("crawl/*.warc.gz")),
        [],
    )
    while data:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    records = list(filter(None, records))
    assert len(records) == 3
    assert all(
        rec.startswith(b"WARC/1.1\r\n") and rec.endswith(b"\r\n\r\n") for rec in records
    )


def test_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    payload_sizes = [30_000 if n % 5 == 0 else 900 for n in range(100)]
    payloads = {
        n: random.Random(n).randbytes(size) for n, size in enumerate(payload_sizes)
    }
    rows = [
        (n, "http://a.example", NOON, None, payload) for n, payload in payloads.items()
    ]
    result_df = round_trip(spark, tmp_path / "crawl", rows, file_bytes=64_000)
    assert (
        dict(result_df.select("capture_id", "response.payload").collect()) == payloads
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("crawl/*.warc.gz")]
    assert 32_000 < max(file_sizes) < 64_000 + 31_000


def test_handles_nulls_line_breaks_and_duplicate_rows(spark, tmp_path):
    duplicate_row = (
        1,
        "http://a.example/\r\nWARC-Type: x",
        NOON,
        "a\nb",
        ALL_BYTE_VALUES,
    )
    rows = round_trip(
        spark, tmp_path / "crawl", [duplicate_row, duplicate_row, (None,) * 5]
    ).collect()
    actual = sorted(
        ((r.capture_id, r.target_uri, r.response.payload) for r in rows), key=repr
    )
    escaped_row = (1, "http://a.example/%0D%0AWARC-Type: x", ALL_BYTE_VALUES)
    assert actual == [escaped_row, escaped_row, (None, None, b"")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path / "crawl", []).collect() == []


def record(record_type, record_id, block, *concurrent_ids):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n  <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += ["Content-Type: application/http"] * (record_type != "metadata")
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_joins_records_in_either_direction_and_across_files(spark, tmp_path):
    first_warc = record("request", "q1", "GET /1\r\n\r\n")
    first_warc += record("metadata", "m1", "by: request", "q1")
    first_warc += record("warcinfo", "i", "") + record(
        "metadata", "m9", "orphan", "absent"
    )
    first_warc += record("response", "r2", "200\r\n\r\ntwo") + record(
        "response", "r3", "200\n\nthree"
    )
    second_warc = record("response", "r1", "200\r\n\r\none", "q1")
    second_warc += record("request", "q2", "GET /2", "r2")
    second_warc += record("metadata", "m2", "by: both", "r2", "q2") * 2
    (tmp_path / "first.warc").write_bytes(first_warc)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second_warc))
    transactions_df = assemble_transactions(read_records(spark, str(tmp_path)))
    result_df = transactions_df.select(
        "record_id", "response.payload", "request.http_head", "metadata.fields"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("<r1>", b"one", "GET /1", ["by: request"]),
        ("<r2>", b"two", "GET /2", ["by: both"]),
        ("<r3>", b"three", None, []),
    ]


# These archives are deliberately corrupted for the test.
VALID_RECORD = record("response", "r", "200\r\n\r\nbody")
CORRUPT_ARCHIVES = (
    VALID_RECORD + VALID_RECORD[:-8],
    VALID_RECORD + b"junk",
    gzip.compress(VALID_RECORD) + gzip.compress(VALID_RECORD)[:25],
)


@pytest.mark.parametrize("content", CORRUPT_ARCHIVES, ids=["cut", "junk", "cut_gzip"])
def test_reports_corruption_after_valid_records(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    valid_row, error_row = (
        read_records(spark, str(tmp_path)).orderBy("ordinal").collect()
    )
    assert (valid_row.payload, valid_row.error) == (b"body", None)
    assert error_row.error and error_row.record_id is None
