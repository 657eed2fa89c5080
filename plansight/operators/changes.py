"""What changed on a page from one capture to the next.

A page is a list of named values: the labels and cells of a summary or details
page, or the comments of a comment page, named by who wrote them and when.
Captures are put in order by their moments alone; only those that differ from the
one before are brought together with it and aligned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plansight.operators.extract import parallel_for_parse, parse_comment_pages, parse_table_pages
from plansight.session import materialize, ship_package

CHANGES = "array<struct<change string, old_place int, new_place int>>"


def _items(column: str, name: Column, value: Column) -> Column:
    return F.transform(column, lambda x: F.struct(name(x).alias("name"), value(x).alias("value"))).alias("items")


def page_items(snapshots: DataFrame) -> DataFrame:
    """(url, at, page_kind, items): what each capture of a page showed.

    Failed captures and record pages without any labelled value show nothing and
    are left out.  Of captures of one moment the largest id counts."""
    usable = snapshots.where(F.col("html").isNotNull() & F.col("error").isNull()
                             & F.col("url").isNotNull() & F.col("fetched_at").isNotNull())
    pages = lambda *kinds: parallel_for_parse(usable.where(F.col("page_kind").isin(*kinds)).select(
        "snapshot_id", "page_kind", "url", F.col("fetched_at").alias("at"), "html"))
    keys = ("snapshot_id", "page_kind", "url", "at")
    records = parse_table_pages(pages("summary", "details")).where(F.size("fields") > 0).withColumn(
        "entries", F.map_entries("fields")).select(*keys, _items("entries", lambda e: e.key, lambda e: e.value))
    comments = parse_comment_pages(pages("comments")).select(*keys, _items(
        "comments", lambda c: F.concat_ws(", ", c.raw_address, c.raw_date), lambda c: F.concat_ws(" ", c.raw_stance, c.raw_text)))
    return records.union(comments).groupBy("url", "at").agg(
        F.max_by(F.struct("page_kind", "items"), "snapshot_id").alias("page")).select("url", "at", "page.*")


def _with_capture_before(captures: DataFrame) -> DataFrame:
    """(url, at, digest) with ``before``, the at and digest of the capture before.

    Captures are ordered day by day, then the days of a page, so that a page
    captured all the time is not put in order by one task."""
    days = captures.withColumn("day", F.date_trunc("day", "at"))
    this = F.struct("at", "digest")
    last = days.groupBy("url", "day").agg(F.max(this).alias("last"))
    earlier = last.select("url", "day", F.lag("last").over(Window.partitionBy("url").orderBy("day")).alias("earlier"))
    inside = days.withColumn("before", F.lag(this).over(Window.partitionBy("url", "day").orderBy("at")))
    return inside.join(earlier, ["url", "day"]).select("url", "at", "digest", F.coalesce("before", "earlier").alias("before"))


def _align_batches(batches):
    import pyarrow as pa

    from plansight.functions.alignment import align

    kind = pa.list_(pa.struct([("change", pa.string()), ("old_place", pa.int32()), ("new_place", pa.int32())]))
    for b in batches:
        old, new = ([[(item["name"], item["value"]) for item in page] for page in b.column(b.schema.get_field_index(side)).to_pylist()]
                    for side in ("old", "new"))
        found = [[dict(zip(("change", "old_place", "new_place"), change)) for change in align(*pair)] for pair in zip(old, new)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, kind)], names=[*b.schema.names, "changes"])


def page_changes(snapshots: DataFrame) -> DataFrame:
    """(url, page_kind, previous_at, changed_at, item, change, old_place,
    new_place, old_value, new_value): a row for each item that a capture shows
    otherwise than the one before.

    ``change`` is 'added', 'removed', 'changed' or 'moved'; places count from 1.
    Leave out captures that the portal blocked: a blocked comment page looks like
    one without comments.  Each url is followed by itself: a comment that newer ones push to the next
    page is removed from one and added to the other."""
    pages = materialize(page_items(snapshots).withColumn("digest", F.md5(F.to_json("items"))), "page_items")
    pairs = _with_capture_before(pages.select("url", "at", "digest")).where(F.col("digest") != F.col("before.digest"))
    changed = pairs.select("url", "at", F.col("before.at").alias("previous_at"))
    both = changed.join(pages.select("url", "at", "page_kind", F.col("items").alias("new")), ["url", "at"]).join(
        pages.select("url", F.col("at").alias("previous_at"), F.col("items").alias("old")), ["url", "previous_at"])
    ship_package(snapshots.sparkSession)
    aligned = both.mapInArrow(_align_batches, T.StructType([*both.schema, T.StructField("changes", T.DataType.fromDDL(CHANGES))]))
    value = lambda side, field: F.try_element_at(side, F.col(f"c.{side}_place"))[field]
    return aligned.withColumn("c", F.explode("changes")).select(
        "url", "page_kind", "previous_at", F.col("at").alias("changed_at"), F.coalesce(value("new", "name"), value("old", "name")).alias("item"),
        "c.change", "c.old_place", "c.new_place", value("old", "value").alias("old_value"), value("new", "value").alias("new_value"))
