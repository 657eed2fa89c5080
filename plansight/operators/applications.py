"""Application records from captured summary and details pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight import schemas
from plansight.functions import urls
from plansight.operators.extract import parallel_for_parse, parse_table_pages
from plansight.session import materialize

SUMMARY_COLS = tuple(c for _, c in schemas.SUMMARY_FIELDS)
DETAILS_COLS = tuple(c for _, c in schemas.DETAILS_FIELDS)


def _fields(pairs):
    return [F.try_element_at("fields", F.lit(label)).alias(col) for label, col in pairs]


def summary_fields(snapshots: DataFrame, max_attempt: int | None = None, distinct: bool = True) -> DataFrame:
    """Six labelled values of each summary snapshot.

    (snapshot_id, url, attempt, has_html, reference … decision_date).
    ``max_attempt`` drops later attempts before parsing.  With
    ``distinct=False`` repeated deliveries are kept, for callers that pick
    one row per url by a grouped minimum anyway (saving a shuffle).
    """
    cond = F.col("page_kind") == "summary"
    if max_attempt is not None:
        cond = cond & F.col("attempt").between(1, max_attempt)
    pages = snapshots.where(cond).select(
        "snapshot_id", "url", "attempt", F.col("html").isNotNull().alias("has_html"), "html"
    )
    out = parse_table_pages(parallel_for_parse(pages)).select(
        "snapshot_id", "url", "attempt", "has_html", *_fields(schemas.SUMMARY_FIELDS)
    )
    return out.dropDuplicates(["snapshot_id"]) if distinct else out


def details_fields(snapshots: DataFrame, only_first_attempt: bool = False, distinct: bool = True) -> DataFrame:
    """Three labelled values of each details snapshot (see :func:`summary_fields`
    for ``distinct``)."""
    cond = F.col("page_kind") == "details"
    if only_first_attempt:
        cond = cond & (F.col("attempt") == 1)
    pages = snapshots.where(cond).select("snapshot_id", "url", "attempt", "html")
    out = parse_table_pages(parallel_for_parse(pages)).select(
        "snapshot_id", "url", "attempt", *_fields(schemas.DETAILS_FIELDS)
    )
    return out.dropDuplicates(["snapshot_id"]) if distinct else out


def first_successful_attempt(summaries: DataFrame, max_retries: int = 3) -> DataFrame:
    """Per url, the lowest usable attempt within ``max_retries`` (html present
    and a Reference value), ties by the smallest snapshot_id.

    Returns (url, attempt, snapshot_id, six summary fields).  One grouped
    minimum, combined map-side before the shuffle.
    """
    usable = summaries.where(
        F.col("attempt").between(1, max_retries) & F.col("has_html") & F.col("reference").isNotNull()
    )
    return (
        usable.groupBy("url")
        .agg(F.min(F.struct("attempt", "snapshot_id", *SUMMARY_COLS)).alias("_w"))
        .select("url", "_w.*")
    )


def first_details(details: DataFrame) -> DataFrame:
    """Details fields from attempt 1 of each details url (smallest snapshot_id)."""
    return (
        details.where(F.col("attempt") == 1)
        .groupBy("url")
        .agg(F.min(F.struct("snapshot_id", *DETAILS_COLS)).alias("_d"))
        .select(F.col("url").alias("_details_url"), *[F.col(f"_d.{c}").alias(c) for c in DETAILS_COLS])
    )


def summary_details_join(winners: DataFrame, details: DataFrame) -> DataFrame:
    """Winning summaries with the three details fields; a failed or absent
    details page leaves them NULL and never removes the row."""
    d = first_details(details)
    w = winners.withColumn("_details_url", urls.details_url("url"))
    return w.join(d, "_details_url", "left").select("url", *SUMMARY_COLS, *DETAILS_COLS)


def application_table(snapshots: DataFrame, max_retries: int = 3) -> DataFrame:
    """One complete record per summary url with a winning attempt."""
    winners = first_successful_attempt(summary_fields(snapshots, max_retries, distinct=False), max_retries)
    return summary_details_join(winners, details_fields(snapshots, only_first_attempt=True, distinct=False))


def pages_of(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """The snapshots that records of the requested urls are made from, and few
    others, so that hardly any other page is parsed.

    Urls set single bits of at most 2^20 numbers of 64 bits, which always fit a
    broadcast: page source is never shuffled, however many urls there are."""
    wanted = requests.select(F.col("url").alias("_wanted"))
    wanted = wanted.union(wanted.select(urls.details_url("_wanted")))
    place = lambda url: F.pmod(F.xxhash64(url), F.lit(1 << 26))
    bits = wanted.select(place("_wanted").alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(_place & 63 AS INT))")).alias("_bits"))
    found = snapshots.join(F.broadcast(bits), F.shiftright(place("url"), 6) == F.col("_word"))
    return found.where(F.getbit("_bits", place("url").bitwiseAND(F.lit(63)).cast("int")) == 1).select(*snapshots.columns)


def refresh_records(store: DataFrame, snapshots: DataFrame, arrived: DataFrame) -> DataFrame:
    """Stored application records brought up to date with newly landed pages.

    ``snapshots`` are all captured pages, ``arrived`` those that the store has
    not seen.  Only applications with an arrived page are parsed again.
    Returns the records of all snapshots with ``change``: 'new', 'changed' or
    'same'."""
    known = snapshots.where(F.col("page_kind") == "summary").select("url").distinct()
    new = arrived.select(F.col("page_kind").alias("_kind"), F.col("url").alias("_new")).distinct()
    touched = materialize(known.join(new, (
        (F.col("_kind") == "summary") & F.col("url").eqNullSafe(F.col("_new"))), "left_semi").union(
        known.join(new, (F.col("_kind") == "details") & (urls.details_url("url") == F.col("_new")), "left_semi")
    ).distinct(), "refreshed_urls")
    touched_key = touched.select(F.col("url").alias("_touched"))
    same_url = F.col("url").eqNullSafe(F.col("_touched"))
    fresh = application_table(pages_of(snapshots, touched)).join(touched_key, same_url, "left_semi")
    before = store.select(F.col("url").alias("_touched"), F.struct(*schemas.RECORD_FIELDS).alias("_before"))
    change = F.when(F.col("_before").isNull(), "new").when(
        F.struct(*schemas.RECORD_FIELDS).eqNullSafe(F.col("_before")), "same").otherwise("changed")
    columns = ["url", *schemas.RECORD_FIELDS]
    return fresh.join(before, same_url, "left").select(*columns, change.alias("change")).union(
        store.join(touched_key, same_url, "left_anti").select(*columns, F.lit("same")))


def application_records(requests: DataFrame, snapshots: DataFrame, max_retries: int = 3) -> DataFrame:
    """Exactly one record per request row, repeats included.

    ``requests`` must have a ``url`` column; its other columns come first
    in the output.  Requests without a winning summary (or with a NULL url)
    keep only their url.
    """
    records = application_table(snapshots, max_retries).withColumnRenamed("url", "_url")
    keep = [c for c in requests.columns]
    return requests.join(records, requests["url"] == records["_url"], "left").select(
        *keep, *schemas.RECORD_FIELDS
    )
