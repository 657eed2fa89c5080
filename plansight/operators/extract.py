"""Extraction from captured pages: one HTML parse per page inside tasks.

Each ``parse_*`` function maps Arrow batches of (…, url, html) rows
through :mod:`plansight.functions.html` with ``mapInArrow`` and returns
the same rows with ``html`` replaced by compact parsed columns, so no
later shuffle carries page source.  Filters and projections must be
applied before calling them: they do not pass through the Python stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plansight import schemas
from plansight.session import ship_package

LINKS = T.StructField("links", T.ArrayType(T.StringType()))
HAS_NEXT = T.StructField("has_next", T.BooleanType())
FIELDS = T.StructField("fields", T.MapType(T.StringType(), T.StringType()))
COMMENTS = T.StructField("comments", T.ArrayType(schemas.COMMENT_FIELDS))


#: Bytes of page source parsed before their results leave the task; a larger page
#: is parsed alone.
PARSE_BYTES = 1 << 20


def _page_groups(batches):
    """The rows of Arrow batches in groups of about ``PARSE_BYTES`` of html.

    Parsed pages take many times the memory of their source as Python objects,
    and a batch may hold thousands of pages."""
    import pyarrow.compute as pc

    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(b.schema.get_field_index("html"))), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > PARSE_BYTES:
                yield b.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield b.slice(start)


def _search_batches(batches):
    import pyarrow as pa

    from plansight.functions import html as H

    for b in _page_groups(batches):
        urls = b.column(b.schema.get_field_index("url")).to_pylist()
        pages = b.column(b.schema.get_field_index("html")).to_pylist()
        links, nexts = [], []
        for u, h in zip(urls, pages):
            if h is None:
                links.append(None)
                nexts.append(False)
                continue
            lk, nx = H.search_page(u, h)
            links.append(lk)
            nexts.append(nx)
        yield _replace_html(
            b, [("links", pa.array(links, pa.list_(pa.string()))), ("has_next", pa.array(nexts, pa.bool_()))]
        )


def _table_batches(batches):
    import pyarrow as pa

    from plansight.functions import html as H

    mtype = pa.map_(pa.string(), pa.string())
    for b in _page_groups(batches):
        pages = b.column(b.schema.get_field_index("html")).to_pylist()
        out = []
        for h in pages:
            if h is None:
                out.append(None)
                continue
            out.append(list(H.table_values(h).items()))
        yield _replace_html(b, [("fields", pa.array(out, mtype))])


def _comment_batches(batches):
    import pyarrow as pa

    from plansight.functions import html as H

    st = pa.struct([(f, pa.string()) for f in ("raw_text", "raw_address", "raw_stance", "raw_date")])
    for b in _page_groups(batches):
        pages = b.column(b.schema.get_field_index("html")).to_pylist()
        out = []
        for h in pages:
            if h is None:
                out.append(None)
                continue
            out.append(
                [
                    {"raw_text": t, "raw_address": a, "raw_stance": s, "raw_date": d}
                    for t, a, s, d in H.comments(h)
                ]
            )
        yield _replace_html(b, [("comments", pa.array(out, pa.list_(st)))])


def _replace_html(batch, new_cols):
    import pyarrow as pa

    names = [n for n in batch.schema.names if n != "html"]
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
    for name, arr in new_cols:
        names.append(name)
        arrays.append(arr)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _out_schema(df: DataFrame, *fields: T.StructField) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name != "html"]
    return T.StructType(kept + list(fields))


def parallel_for_parse(df: DataFrame) -> DataFrame:
    """Deal pages over as many tasks as ``spark.plansight.parsePartitions``
    says before the Python parse.

    Without that setting the scan's splits decide, and no page source is
    shuffled.  It is for tables in one small file, which one task would parse.
    """
    tasks = df.sparkSession.conf.get("spark.plansight.parsePartitions", None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df


def parse_search_pages(df: DataFrame) -> DataFrame:
    """Replace ``html`` by ``links`` (array, NULL for NULL html) and ``has_next``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_search_batches, _out_schema(df, LINKS, HAS_NEXT))


def parse_table_pages(df: DataFrame) -> DataFrame:
    """Replace ``html`` by ``fields``: first-wins map label -> cell text."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_table_batches, _out_schema(df, FIELDS))


def parse_comment_pages(df: DataFrame) -> DataFrame:
    """Replace ``html`` by ``comments``: array of raw comment fields."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_comment_batches, _out_schema(df, COMMENTS))


# ---------------------------------------------------------------------------
# Extraction jobs over the snapshot table.


def search_link_extract(snapshots: DataFrame) -> DataFrame:
    """Links of each distinct search snapshot with html, in document order.

    Returns (snapshot_id, search_id, page_no, link_pos, url).
    """
    pages = snapshots.where((F.col("page_kind") == "search") & F.col("html").isNotNull()).select(
        "snapshot_id", "search_id", "page_no", "url", "html"
    )
    parsed = parse_search_pages(pages).drop("has_next").dropDuplicates(["snapshot_id"])
    return parsed.select(
        "snapshot_id", "search_id", "page_no", F.posexplode("links").alias("link_pos", "link")
    ).select(
        "snapshot_id", "search_id", "page_no", (F.col("link_pos") + 1).cast("int").alias("link_pos"),
        F.col("link").alias("url"),
    )


def next_page_detect(snapshots: DataFrame) -> DataFrame:
    """Whether each distinct search snapshot offers an enabled Next link."""
    pages = snapshots.where(F.col("page_kind") == "search").select(
        "snapshot_id", "search_id", "page_no", "url", "html"
    )
    return (
        parse_search_pages(pages)
        .select("snapshot_id", "search_id", "page_no", "has_next")
        .dropDuplicates(["snapshot_id"])
    )


DEFAULT_LABELS = tuple(label for label, _ in schemas.SUMMARY_FIELDS + schemas.DETAILS_FIELDS)


def table_value_extract(snapshots: DataFrame, labels=DEFAULT_LABELS) -> DataFrame:
    """(snapshot_id, label, value) for summary and details pages with html."""
    pages = snapshots.where(
        F.col("page_kind").isin("summary", "details") & F.col("html").isNotNull()
    ).select("snapshot_id", "url", "html")
    parsed = parse_table_pages(pages).dropDuplicates(["snapshot_id"])
    wanted = F.array(*[F.lit(x) for x in labels])
    return parsed.select("snapshot_id", "fields", F.explode(wanted).alias("label")).select(
        "snapshot_id", "label", F.try_element_at("fields", F.col("label")).alias("value")
    )


def comment_extract(snapshots: DataFrame) -> DataFrame:
    """Raw comment elements of each distinct comments snapshot with html."""
    pages = snapshots.where(
        (F.col("page_kind") == "comments") & F.col("html").isNotNull()
    ).select("snapshot_id", "url", "attempt", "html")
    parsed = parse_comment_pages(pages).dropDuplicates(["snapshot_id"])
    return explode_comments(parsed).select(
        "snapshot_id", "url", "attempt", "comment_pos", "raw_text", "raw_address", "raw_stance", "raw_date"
    )


def explode_comments(parsed: DataFrame) -> DataFrame:
    """One row per parsed comment with its 1-based ``comment_pos``."""
    keep = [c for c in parsed.columns if c != "comments"]
    return parsed.select(*keep, F.posexplode("comments").alias("comment_pos", "c")).select(
        *keep, (F.col("comment_pos") + 1).cast("int").alias("comment_pos"), "c.*"
    )
