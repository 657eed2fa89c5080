"""What application records said at any time.

Every capture of a page says what a record's fields were at that moment.  Equal
captures in a row say nothing new, so they are dropped month by month first; what
is left of an application is put in order as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plansight import schemas
from plansight.functions import urls
from plansight.operators.applications import DETAILS_COLS, SUMMARY_COLS
from plansight.operators.extract import parallel_for_parse, parse_table_pages
from plansight.session import materialize


def _captures(snapshots: DataFrame, kind: str, fields: tuple, needed: tuple[str, ...]) -> DataFrame:
    """(url, at, seen): the fields of a page whenever they differ from its
    capture before, and once each month."""
    pages = snapshots.where((F.col("page_kind") == kind) & F.col("html").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "snapshot_id", "url", "fetched_at", "html")
    values = parse_table_pages(parallel_for_parse(pages)).select(
        "snapshot_id", "url", "fetched_at", F.struct(*[F.try_element_at("fields", F.lit(label)).alias(name) for label, name in fields]).alias("seen"))
    told = values.where(F.coalesce(*[F.col(f"seen.{c}") for c in needed]).isNotNull())
    # Of captures of one moment the largest id counts; repeated deliveries disappear as well.
    latest = told.groupBy("url", F.col("fetched_at").alias("at")).agg(F.max_by("seen", "snapshot_id").alias("seen"))
    month = Window.partitionBy("url", F.date_trunc("month", "at")).orderBy("at")
    before = F.lag(F.struct("seen")).over(month)
    return latest.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.seen").eqNullSafe(F.col("seen"))).drop("before")


def application_history(snapshots: DataFrame) -> DataFrame:
    """(url, valid_from, valid_to, nine record fields): a row for each longest
    period in which a record did not change; valid_to is NULL for the last one.

    A summary page counts if it has a Reference, a details page if it has any of
    its fields, so blocked pages erase nothing.  History begins with the first
    summary page.  The order in which pages arrive does not matter."""
    summaries = materialize(_captures(snapshots, "summary", schemas.SUMMARY_FIELDS, ("reference",)), "summary_captures")
    details = _captures(snapshots, "details", schemas.DETAILS_FIELDS, DETAILS_COLS)
    owners = summaries.select(F.col("url").alias("owner"), urls.details_url("url").alias("url")).distinct()
    none = lambda df, name: F.lit(None).cast(df.schema["seen"].dataType).alias(name)
    both = summaries.select("url", "at", F.col("seen").alias("summary"), none(details, "details")).union(
        details.join(owners, "url").select("owner", "at", none(summaries, "summary"), "seen"))
    moments = both.groupBy("url", "at").agg(F.first("summary", True).alias("summary"), F.first("details", True).alias("details"))
    order = Window.partitionBy("url").orderBy("at")
    state = moments.select("url", "at", F.last("summary", True).over(order).alias("summary"), F.last("details", True).over(order).alias("details"))
    fields = [*[F.col(f"summary.{c}").alias(c) for c in SUMMARY_COLS], *[F.col(f"details.{c}").alias(c) for c in DETAILS_COLS]]
    record = state.where("summary IS NOT NULL").select("url", "at", F.struct(*fields).alias("record"))
    changes = record.withColumn("before", F.lag("record").over(order)).where(~F.col("record").eqNullSafe(F.col("before")))
    return changes.select("url", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "record.*")


def records_as_of(requests: DataFrame, history: DataFrame, url: str, moment: str) -> DataFrame:
    """``requests`` with the record fields as they were at column ``moment``;
    NULL before an application's history begins."""
    past = history.withColumnRenamed("url", "_url")
    then = (F.col(url) == F.col("_url")) & (F.col(moment) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(moment) < F.col("valid_to")))
    return requests.join(past, then, "left").select(*requests.columns, "valid_from", *schemas.RECORD_FIELDS)
