"""Main-text extraction using per-host templates inferred from token equivalence classes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegauge.llm.batches import MEGABYTE, split_batches_by_size
from tonegauge.llm.equivalence import Token, build_template
from tonegauge.llm.frames import (
    unique_column_name,
    broadcast_if_small,
    limit_batch_bytes,
    text_or_empty,
)
from tonegauge.llm.slots import (
    PageTemplate,
    extract_page_text,
    hash_page_layout,
    extract_page_tokens,
)
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import materialize_with_size

_HOST = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^:/?#]*)"
_PAGE_FIELDS = (
    "host string, source long, page long, layout long, tokens array<struct<token:long,parent:long,"
    "slot:long,depth:int,kind:string,occurrences:long,weight:long,paragraph_prose:long>>"
)
_TEMPLATE_FIELDS = (
    "host string, layout long, "
    "classes array<struct<class_id:long,nested_in:long,pages:long,occurrences:long,"
    "tokens:array<long>>>, main_role long, fixed_texts array<long>, record_roles array<long>, "
    "content_roles array<long>"
)


def extract_host(url_col: str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has none."""
    return lower(regexp_extract(text_or_empty(url_col), _HOST, 1))


def infer_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per host and ``layout`` that has a template. See ``build_template``.

    The row with a null layout is inferred from all of the host's pages. If a host has multiple
    layouts, each one with at least ``min_pages`` pages also gets a row, regardless of its share of
    the host's pages.

    A token is included if it appears on at least ``min_pages`` pages and at least ``min_share`` of
    the group's pages. Its occurrence vector is represented as a sum of per-page hashes, which is
    partially aggregated before the shuffle, so even a large host's pages are never collected into
    one task. Pages without a host are ignored, and pages that differ only in boilerplate are
    deduplicated.
    """
    page_schema, template_schema = map(
        StructType.fromDDL, (_PAGE_FIELDS, _TEMPLATE_FIELDS)
    )
    page_arrow_type = pa.struct(to_arrow_schema(page_schema))
    template_arrow_schema = to_arrow_schema(template_schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", 4 * MEGABYTE):
            rows = zip(*batch.to_pydict().values())
            tokenized = [
                (host, source, *extract_page_tokens(html))
                for host, source, html in rows
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(tokenized, page_arrow_type))

    def infer_group_template(
        key: tuple[pa.Scalar, ...], group_tokens: pa.Table
    ) -> pa.Table:
        rows = group_tokens.select(Token._fields).to_pylist()
        template = build_template([Token(**row) for row in rows])
        host, layout = (part.as_py() for part in key)
        return pa.Table.from_pylist(
            [{"host": host, "layout": layout, **template}], template_arrow_schema
        )

    pages_with_host = pages.select(
        extract_host(url_col).alias("host"),
        xxhash64(html_col).alias("source"),
        text_or_empty(html_col).alias("html"),
    ).where(col("host") != "")
    tokens = (
        pages_with_host.mapInArrow(tokenize, page_schema)
        .groupBy("host", "page", "layout")
        .agg(min_by("tokens", "source").alias("tokens"))
        .select("host", "page", "layout", inline("tokens"))
        .withColumn("layout", explode(array("layout", lit(None))))
        .groupBy("host", "layout", "token", "parent", "slot", "depth", "kind")
        .agg(
            F.sum(F.hash("page", "occurrences")).alias("vector"),
            count("*").alias("pages"),
            *[
                F.sum(name).alias(name)
                for name in ("occurrences", "weight", "paragraph_prose")
            ],
        )
        .where(col("pages") >= min_pages)
    )
    # The root element appears on every page, so it gives the page count of the host or layout.
    tokens = materialize_with_size(tokens).table.withColumn(
        "group", struct("host", "layout")
    )
    sizes = tokens.groupBy("group").agg(
        F.max("pages").alias("size"), count("*").alias("n")
    )
    sizes = sizes.withColumn(
        "host_size", F.max("size").over(Window.partitionBy("group.host"))
    )
    sizes = sizes.where(col("group.layout").isNull() | (col("size") < col("host_size")))
    tokens_with_sizes = join_totals(
        tokens, materialize_with_size(sizes), ["group"], "n"
    )
    frequent_tokens = tokens_with_sizes.where(col("pages") >= min_share * col("size"))
    return frequent_tokens.groupBy("host", "layout").applyInArrow(
        infer_group_template, template_schema
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main content as ``text``, inferring ``templates`` if they are not given.

    The template identifies the content slots, and the fixed texts and record lists to remove.
    Elements clearly marked up as a menu, header, footer, sidebar, notice, ad, form or comment are
    also removed, since their text may differ on every page. A page without a template falls back to
    its highest-weighted slot. Ties in weight go to the first slot. Character references are
    decoded, ASCII whitespace within a block is collapsed to one space, and blocks are trimmed and
    joined with newlines in document order.

    Each page uses the union of its layout's and host's fixed texts and records. The layout's
    content slots take precedence over the host's.

    Null or empty HTML produces an empty string, and a null URL has no host. Pages are parsed in
    full regardless of length or depth, and duplicate rows are preserved. An existing ``text``
    column is overwritten; other columns pass through. Empty input returns no rows.
    """
    limit_batch_bytes(pages.sparkSession)
    if templates is None:
        templates = infer_templates(pages, url_col=url_col, html_col=html_col)
    names = ("host", "size", "template", "layouts", "layout", "own")
    host, size, host_template, layout_count, layout, layout_template = (
        unique_column_name(pages, name) for name in names
    )
    materialized_templates = materialize_with_size(
        templates.select("host", "layout", struct(*PageTemplate._fields)).toDF(
            host, layout, layout_template
        )
    )
    templates_by_host = materialized_templates.table.groupBy(host).agg(
        first(when(col(layout).isNull(), col(layout_template)), ignorenulls=True).alias(
            host_template
        ),
        count(layout).alias(layout_count),
    )
    pages_with_host = pages.withColumn(host, extract_host(url_col))
    host_totals = (
        pages_with_host.groupBy(host)
        .agg(count("*").alias(size))
        .join(templates_by_host, host, "left")
    )

    def extract_text(html: pa.Scalar, *template_structs: pa.Scalar) -> str:
        host_level, layout_level = (
            PageTemplate(**(value.as_py() or {})) for value in template_structs
        )
        preferred = host_level if layout_level.main_role is None else layout_level
        merged = PageTemplate(
            preferred.main_role,
            {*host_level.fixed_texts, *layout_level.fixed_texts},
            {*host_level.record_roles, *layout_level.record_roles},
            set(preferred.content_roles),
        )
        return extract_page_text(html.as_py(), merged)

    @arrow_udf("string")
    def extract_text_udf(
        htmls: pa.Array, host_templates: pa.Array, layout_templates: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(map(extract_text, htmls, host_templates, layout_templates)),
            pa.string(),
        )

    @arrow_udf("long")
    def hash_layout_udf(htmls: pa.Array) -> pa.Array:
        hashes = [
            hash_page_layout(html.as_py()) if html.is_valid else None for html in htmls
        ]
        return pa.array(hashes, pa.int64())

    joined = join_totals(
        pages_with_host, materialize_with_size(host_totals), [host], size
    )
    # Only pages from hosts with multiple layouts need an extra parse to identify their layout.
    joined = joined.withColumn(
        layout, hash_layout_udf(when(col(layout_count) > 0, col(html_col)))
    )
    joined = joined.join(
        broadcast_if_small(materialized_templates), [host, layout], "left"
    )
    extracted = joined.withColumn(
        "text",
        extract_text_udf(text_or_empty(html_col), host_template, layout_template),
    )
    return extracted.drop(
        host, size, host_template, layout_count, layout, layout_template
    )
