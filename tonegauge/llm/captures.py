"""Web captures as WARC transactions: a request, a response or revisit, and metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    convert_timezone,
    count,
    date_format,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from tonegauge.llm.frames import unique_column_name, broadcast_if_small
from tonegauge.llm.warc_files import (
    FILE_BYTES,
    LINE_END,
    header_lines,
    record,
    write_records,
)
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The metadata record field that stores the caller's capture id.
CAPTURE_ID_FIELD = "capture-id"

_HTTP_CONTENT_TYPE = "application/http"


def archive_captures(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each row as one transaction to WARC files in a new ``folder``.

    The input columns are ``capture_id``, ``url``, ``fetched_at`` (timestamp), ``content_type`` and
    ``payload`` (binary); others are ignored. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the capture with the smallest id is stored as a response, and the others as
    revisits of it. Files roll over at about ``file_bytes``.

    A null payload is treated as empty, and any other null omits its header. Null ids sort first.
    Duplicate rows are all written, with the same record ids. Payloads are never truncated, and
    empty input produces a folder with no records.
    """
    payload = coalesce(col("payload"), lit(b""))
    normalized = captures.select(
        "capture_id", "url", "fetched_at", "content_type", payload.alias("payload")
    )
    identity = struct(
        "capture_id", "url", unix_micros("fetched_at"), "content_type", "digest"
    )
    with_digest = normalized.withColumn("digest", sha2("payload", 256))
    keyed = with_digest.withColumn("key", md5(to_json(identity)))

    # Detect revisits from digests alone, so payloads are shuffled only if the revisits are too
    # large to broadcast.
    candidates = keyed.filter(octet_length("payload") >= min_revisit_bytes)
    digests = materialize(candidates.select("capture_id", "key", "digest"))
    original_key = F.min(struct("capture_id", "key"))["key"].alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(original_key, count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = join_totals(
        digests, materialize_with_size(originals), ["digest"], "n"
    ).filter("key != original")
    revisits = materialize_with_size(revisits.select("key", "original").distinct())

    transactions = keyed.join(broadcast_if_small(revisits), "key", "left")
    records = transactions.select(explode(_build_transaction_records()).alias("record"))
    write_records(records, folder, file_bytes)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource record from ``read_records``.

    Each row has the capture's ``record_id``, ``target_uri`` and ``date``, its full record as
    ``response``, its earliest ``request`` and an array of its ``metadata`` records, each with its
    block as text in ``fields``. Records are joined on ``WARC-Concurrent-To`` in either direction,
    directly or through another companion (request or metadata) record, and may span files.

    A capture without companions has a null request and empty metadata. Orphaned companions are
    dropped and duplicate companions count once; duplicate captures each produce a row. Extra
    columns, and a ``payload`` of any type, are preserved in ``response``. Empty input returns no
    rows.
    """

    def companion_struct(record_type: str, **extra_fields: Column) -> Column:
        columns = [value.alias(name) for name, value in extra_fields.items()]
        return when(
            col("record_type") == record_type, struct("date", "record_id", *columns)
        )

    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    record_index = materialize(
        records.filter(
            col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES)
        ).select(
            "record_id",
            "concurrent_to",
            is_capture.alias("is_capture"),
            companion_struct("request", http_head=col("http_head")).alias("request"),
            companion_struct("metadata", fields=col("fields")).alias("metadata"),
        )
    )
    directed_links = record_index.select(
        col("record_id").alias("one"), explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "one"))
    capture_ids = record_index.filter("is_capture").select(
        col("record_id").alias("one")
    )
    direct = materialize(
        links.join(capture_ids, "one", "left_semi").toDF("capture", "companion")
    )

    # A companion with no direct link to a capture inherits the captures of its linked companions.
    companions = record_index.filter("NOT is_capture").withColumnRenamed(
        "record_id", "companion"
    )
    unmatched = companions.select("companion").join(direct, "companion", "left_anti")
    via_links = unmatched.join(links.toDF("companion", "via"), "companion")
    indirect = via_links.join(direct.toDF("capture", "via"), "via").select(
        "capture", "companion"
    )

    companions_by_capture = (
        direct.union(indirect)
        .join(companions, "companion")
        .groupBy(col("capture").alias("record_id"))
        .agg(
            F.min("request").alias("request"),
            sort_array(collect_set("metadata")).alias("metadata"),
        )
    )
    captures = records.filter(is_capture).select(
        "record_id", "target_uri", "date", struct("*").alias("response")
    )
    transactions = captures.join(companions_by_capture, "record_id", "left")
    return transactions.withColumn("metadata", coalesce("metadata", array()))


def resolve_revisits(transactions: DataFrame, value_expr: Column) -> DataFrame:
    """Add ``original``: ``value_expr`` evaluated on the transaction that each revisit refers to.

    The value is null for other rows, and for revisits whose original is missing from the input.
    The join is salted to spread the revisits of one original across tasks. An existing
    ``original`` column is overwritten. The input is scanned three times.
    """
    target_col, salt_col, value_col = (
        unique_column_name(transactions, name) for name in ("target", "lane", "found")
    )
    num_salts = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_revisit = col("response.record_type") == "revisit"
    salted = transactions.withColumns(
        {
            target_col: when(is_revisit, col("response.refers_to")),
            salt_col: pmod(
                xxhash64("record_id"), when(is_revisit, num_salts).otherwise(2**62)
            ),
        }
    )
    originals = transactions.filter(~is_revisit).groupBy(
        col("record_id").alias(target_col)
    )
    originals = originals.agg(any_value(value_expr).alias(value_col))
    lookup = (
        salted.filter(is_revisit)
        .select(target_col, salt_col)
        .distinct()
        .join(originals, target_col)
    )
    joined = salted.join(lookup, [target_col, salt_col], "left")
    return joined.withColumn("original", col(value_col)).drop(
        target_col, salt_col, value_col
    )


def _record_id(key_col: str, kind: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    digest = md5(concat(col(key_col), lit(kind)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_transaction_records() -> Column:
    """Build an array of a row's request, response or revisit, and metadata records."""
    is_revisit = col("original").isNotNull()
    capture_record_id = _record_id("key", "capture")
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), col("fetched_at").cast("timestamp_ntz")
    )

    def warc_headers(
        record_type: Column, record_id: Column, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": col("url"),
            "Content-Type": lit(content_type),
        }

    def http_head(start_line: Column, headers: dict[str, Column]) -> Column:
        line_end = lit(LINE_END)
        return concat(start_line, line_end, header_lines(headers), line_end).cast(
            "binary"
        )

    host, path = (
        regexp_extract("url", r"^[^:/]+://([^/?#]*)/?([^#\s]*)", group)
        for group in (1, 2)
    )
    request = http_head(
        concat_ws("", lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    response = http_head(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": col("content_type"),
            "Content-Length": octet_length("payload"),
        },
    )
    capture_type = when(is_revisit, "revisit").otherwise("response")
    return array(
        record(
            warc_headers(
                lit("request"),
                _record_id("key", "request"),
                f"{_HTTP_CONTENT_TYPE};msgtype=request",
            )
            | {"WARC-Concurrent-To": capture_record_id},
            request,
        ),
        record(
            warc_headers(
                capture_type,
                capture_record_id,
                f"{_HTTP_CONTENT_TYPE};msgtype=response",
            )
            | {
                "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
                "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
                "WARC-Refers-To": _record_id("original", "capture"),
            },
            when(is_revisit, response).otherwise(concat(response, "payload")),
        ),
        record(
            warc_headers(
                lit("metadata"),
                _record_id("key", "metadata"),
                "application/warc-fields",
            )
            | {"WARC-Concurrent-To": capture_record_id},
            header_lines({CAPTURE_ID_FIELD: col("capture_id")}).cast("binary"),
        ),
    )
