"""Read and write WARC (ISO 28500) records on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    transform,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tonegauge.llm.batches import MEGABYTE
from tonegauge.sources import files

LINE_END = "\r\n"
SUFFIX = ".warc.gz"
FILE_BYTES = 128 * MEGABYTE

_RAW_RECORD = pa.schema(
    {
        "file": pa.string(),
        "ordinal": pa.int64(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,18})\s*$", re.I | re.M)
_IS_HTTP = re.compile(rb"^content-type:[ \t]*application/http", re.I | re.M)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
_BATCH_BYTES = 8 * MEGABYTE
_BUNDLES_PER_FILE = 32


def header_lines(fields: Mapping[str, Column]) -> Column:
    """Format each non-null field as a ``Name: value`` line, escaping line breaks in the value."""

    def format_line(name: str, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = replace(value.cast("string"), lit(character), lit(escape))
        return concat(lit(f"{name}: "), value, lit(LINE_END))

    return concat_ws("", *[format_line(name, value) for name, value in fields.items()])


def header_values(headers: Column | str, name: str) -> Column:
    """Extract all values of a header, matching its name case-insensitively."""
    return regexp_extract_all(headers, lit(rf"(?dim)^{name}:[ \t]*([^\r\n]*)"), 1)


def header_value(headers: Column | str, name: str) -> Column:
    """Extract the first value of a header, or null if it is missing."""
    return rtrim(get(header_values(headers, name), 0))


def record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize header fields and a binary content block as one WARC record."""
    headers = header_lines({**fields, "Content-Length": octet_length(block)})
    record_header = concat(lit(f"WARC/1.1{LINE_END}"), headers, lit(LINE_END))
    return concat(record_header.cast("binary"), block, lit((2 * LINE_END).encode()))


def write_records(
    records_df: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES, level: int = 1
) -> None:
    """Write the binary ``record`` column to a new directory, with one gzip member per record.

    Regardless of partition size, a file rolls over no later than the record that brings it to
    about ``file_bytes``. This bounds the memory needed by a ``read_records`` task.

    Output goes through Spark's text writer, so failed and retried tasks leave no partial or
    duplicate files. Each value is a bundle of gzip members, and the writer appends a separator to
    it. The separator is a zero byte, which restores the byte stripped from the bundle: the most
    significant byte of the last member's length. If a record is too long for that byte to be zero,
    an empty member is appended to it.
    """

    def compress_record(data: pa.Scalar) -> bytes:
        compressed = zlib.compress(data.as_buffer(), level, wbits=31)
        return compressed + _EMPTY_MEMBER if compressed[-1] else compressed

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            compress_record(data) for batch in batches for data in batch["record"]
        )
        for bundle in _bundle_members(members, max(1, file_bytes // _BUNDLES_PER_FILE)):
            yield pa.record_batch({"bundle": pa.array([bundle[:-1]], pa.binary())})

    bundles_df = records_df.select("record").mapInArrow(
        compress_partition, "bundle binary"
    )
    writer = bundles_df.select(col("bundle").cast("string")).write
    writer.options(maxRecordsPerFile=_BUNDLES_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )
    spark = records_df.sparkSession
    for name in [
        name
        for name in files.list_entry_names(spark, output_dir)
        if name.startswith("part-")
    ]:
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at a path or glob pattern, one row per record.

    ``file`` and ``ordinal`` identify a record, and ``head`` holds all its header lines. The block
    of an HTTP record is split into ``http_head`` and ``payload``; any other block goes entirely
    into ``payload``. Metadata records also expose their payload as text in ``fields``. Payloads
    keep their transfer and content encodings. For a corrupt or truncated file, the records before
    the failure are returned, followed by one row with an ``error`` and no record content.

    Each task holds one compressed file and a few megabytes of its records in memory. Spark rejects
    files of 2 GB or more, which is twice the size that the standard recommends.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _record_batches(file_path, content.as_buffer())

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed_df = files_df.mapInArrow(
        parse_partition, from_arrow_schema(_RAW_RECORD)
    ).withColumns(
        {
            "record_id": header_value("head", "WARC-Record-ID"),
            "record_type": lower(header_value("head", "WARC-Type")),
            "target_uri": header_value("head", "WARC-Target-URI"),
            "date": try_to_timestamp(header_value("head", "WARC-Date")),
            "concurrent_to": transform(
                header_values("head", "WARC-Concurrent-To"), lambda value: rtrim(value)
            ),
            "refers_to": header_value("head", "WARC-Refers-To"),
        }
    )
    is_metadata = col("record_type") == "metadata"
    payload_text = make_valid_utf8(col("payload").cast("string"))
    return parsed_df.withColumn("fields", when(is_metadata, payload_text))


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into bundles of at most ``max_bytes``.

    An oversized member gets its own bundle, followed by empty members so that its full size counts
    toward the per-file bundle limit.
    """
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            yield from [_EMPTY_MEMBER] * ((len(bundle) - 1) // max_bytes)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _record_batches(file_path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(_RAW_RECORD)
    rows = []
    batch_bytes = 0
    for ordinal, fields in enumerate(_parse_records_or_error(content)):
        rows.append((file_path, ordinal, *fields))
        batch_bytes += sum(map(len, filter(None, fields)))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _parse_records_or_error(content: pa.Buffer) -> Iterator[tuple]:
    source = pa.BufferReader(content)
    is_gzip = content[:2].to_pybytes() == _GZIP_MAGIC
    stream = (
        gzip.GzipFile(fileobj=source, mode="rb")
        if is_gzip
        else io.BufferedReader(source)
    )
    try:
        for first_line in stream:
            if not first_line.isspace():
                yield (*_next_record(first_line, stream), None)
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield None, None, None, str(error)


def _next_record(
    first_line: bytes, stream: io.BufferedIOBase
) -> tuple[str, str | None, bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    lines = [first_line]
    while (line := stream.readline()).strip(b"\r\n"):
        if line[0] in b" \t":
            line = lines.pop().rstrip() + b" " + line.lstrip(b" \t")
        lines.append(line)
    headers = b"".join(lines)
    length_match = _LENGTH.search(headers)
    if not length_match or int(length_match[1]) >= 2048 * MEGABYTE:
        raise ValueError("a record has no usable Content-Length")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError("the file ends inside a record")
    if not _IS_HTTP.search(headers):
        return headers.decode(errors="replace"), None, block
    http_headers, payload = [*_BLANK_LINE.split(block, maxsplit=1), b""][:2]
    return (
        headers.decode(errors="replace"),
        http_headers.decode(errors="replace"),
        payload,
    )
