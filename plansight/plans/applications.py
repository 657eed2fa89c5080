"""Application-record jobs and the reports the notebook flow produces."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plansight import schemas
from plansight.functions import dates, urls
from plansight.functions import text as tx
from plansight.operators import addresses as addr
from plansight.operators import applications as A
from plansight.operators import extract as X
from plansight.operators import history
from plansight.operators import search as S
from plansight.operators.precedents import precedents
from plansight.session import materialize, run_folder
from plansight.sources import sinks
from plansight.sources.tables import Tables

# ---------------------------------------------------------------------------
# Page-level jobs


def table_value_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.table_value_extract(Tables(spark, root).page_snapshots.where(
        F.col("page_kind").isin("summary", "details")))


def summary_fields(spark: SparkSession, root: str) -> DataFrame:
    return A.summary_fields(Tables(spark, root).snapshots("summary")).drop("has_html")


def details_fields(spark: SparkSession, root: str) -> DataFrame:
    return A.details_fields(Tables(spark, root).snapshots("details"))


def first_successful_attempt(spark: SparkSession, root: str, max_retries: int = 3) -> DataFrame:
    s = A.summary_fields(Tables(spark, root).snapshots("summary"), max_retries, distinct=False)
    return A.first_successful_attempt(s, max_retries).select("url", "attempt", "snapshot_id")


def summary_details_join(spark: SparkSession, root: str) -> DataFrame:
    return A.application_table(Tables(spark, root).page_snapshots)


def application_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each application's record has had, with its period."""
    return materialize(history.application_history(Tables(spark, root).page_snapshots), "application_history")


def tab_url_derive(spark: SparkSession, root: str) -> DataFrame:
    """Details, comments and first comment page url of every requested application."""
    r = Tables(spark, root).comment_requests.select("application_url").where(
        F.col("application_url").isNotNull()).distinct()
    return r.select(
        "application_url",
        urls.details_url("application_url").alias("details_url"),
        urls.comments_url("application_url").alias("comments_url"),
        urls.comment_page_url(urls.comments_url("application_url"), F.lit(1)).alias("first_page_url"),
    )


# ---------------------------------------------------------------------------
# Records


def application_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per url_lists row, written as an applications table."""
    t = Tables(spark, root)
    rec = A.application_records(t.url_lists, A.pages_of(t.page_snapshots, t.url_lists))
    return sinks.write_table(rec, run_folder(spark, "applications"))


def search_records(spark: SparkSession, root: str, pick: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Records of all search links, or of those that ``pick`` chooses from
    them; then only their pages are parsed."""
    t = Tables(spark, root)
    links = S.postcode_search(t.searches, t.councils, t.snapshots("search")).select(
        "search_id", "url_pos", "council", "url"
    )
    if pick is None:
        return A.application_records(links, t.page_snapshots)
    links = materialize(pick(links), "picked_links")
    return A.application_records(links, A.pages_of(t.page_snapshots, links))


def search_application_records(spark: SparkSession, root: str) -> DataFrame:
    """A record for every search link, written as an applications table."""
    return sinks.write_table(search_records(spark, root), run_folder(spark, "search_applications"))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return addr.address_enrich(search_records(spark, root))


def enriched_applications(spark: SparkSession, root: str) -> DataFrame:
    """Search records with postcode, street, city and cleaned address."""
    return enriched(spark, root)


def application_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five enriched records in search order."""
    return (
        addr.address_enrich(search_records(spark, root, lambda links: links.orderBy("search_id", "url_pos").limit(5)))
        .orderBy("search_id", "url_pos")
        .select("search_id", "url_pos", "reference", "address", "postcode", "cleaned_address")
    )


def postcode_coverage(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root).agg(
        F.count(F.lit(1)).alias("total_records"), F.count("postcode").alias("with_postcode")
    )


def decision_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return (
        enriched(spark, root)
        .where(F.col("decision").isNotNull())
        .groupBy("decision")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .orderBy(F.desc("n_records"), "decision")
    )


def top_postcodes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return (
        enriched(spark, root)
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .orderBy(F.desc("n_records"), "postcode")
        .limit(k)
    )


MISSING_FIELDS = schemas.RECORD_FIELDS + ("postcode", "cleaned_address")


def missing_value_flag(spark: SparkSession, root: str) -> DataFrame:
    """One row per record and field: is the value missing (NULL or blank)?"""
    e = enriched(spark, root)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), tx.is_blank(f).alias("is_missing")) for f in MISSING_FIELDS])
    return e.select("search_id", "url_pos", F.inline(pairs))


def postcode_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    e = enriched(spark, root)
    s = t.searches.select("search_id", tx.postcode_extract("postcode").alias("search_postcode"))
    return (
        e.join(s, "search_id")
        .where(F.col("search_postcode").isNotNull() & F.col("postcode").isNotNull()
               & (F.col("search_postcode") != F.col("postcode")))
        .select("search_id", "url_pos", "search_postcode", "postcode")
    )


def postcode_district_counts(spark: SparkSession, root: str) -> DataFrame:
    e = enriched(spark, root).where(F.col("postcode").isNotNull())
    district = F.regexp_extract("postcode", r"(?s)^(.*) [^ ]*$", 1)
    return e.groupBy("council", district.alias("district")).agg(F.count(F.lit(1)).alias("n_records"))


def _distinct_url_records(e: DataFrame, by_council: bool) -> DataFrame:
    keys = ["council", "url"] if by_council else ["url"]
    return e.dropDuplicates(keys)


def decision_turnaround(spark: SparkSession, root: str) -> DataFrame:
    e = _distinct_url_records(enriched(spark, root), True)
    days = F.datediff(dates.parse_portal_date("decision_date"), dates.parse_portal_date("date_validated"))
    return (
        e.select("council", days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy("council")
        .agg(
            F.count(F.lit(1)).alias("n_decided"),
            F.avg("days").alias("mean_days"),
            F.min("days").cast("int").alias("min_days"),
            F.max("days").cast("int").alias("max_days"),
        )
    )


def application_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per council and month: applications validated, decided, and still open
    at the month's end.

    An application is open from the month of its validation until that of its
    decision, so a running sum over months of +1 and -1 counts the open ones."""
    month = lambda c: F.trunc(dates.parse_portal_date(c), "month")
    e = _distinct_url_records(enriched(spark, root), True).select(
        "council", month("date_validated").alias("start"), month("decision_date").alias("end"),
        (F.col("decision").isNull() & F.col("decision_date").isNull()).alias("undecided"),
    ).where(F.col("start").isNotNull() & (F.col("end").isNotNull() | F.col("undecided")))
    event = lambda at, validated, decided, opened: F.struct(
        at.alias("month"), F.lit(validated).alias("validated"), F.lit(decided).alias("decided"), opened.alias("opened"))
    stays = F.when(F.col("end") <= F.col("start"), 0).otherwise(1)
    counts = e.select("council", F.inline(F.array(
        event(F.col("start"), 1, 0, stays), event(F.col("end"), 0, 1, -stays)))).where("month IS NOT NULL").groupBy(
        "council", "month").agg(*[F.sum(c).alias(c) for c in ("validated", "decided", "opened")])
    span = counts.groupBy("council").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.col("council").alias("_council"), F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    filled = months.join(counts, F.col("_council").eqNullSafe(F.col("council")) & (F.col("_month") == F.col("month")), "left")
    so_far = Window.partitionBy("_council").orderBy("_month")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return filled.select(
        F.col("_council").alias("council"), F.col("_month").alias("month"), zero(F.col("validated")).alias("validated"),
        zero(F.col("decided")).alias("decided"), zero(F.sum("opened").over(so_far)).alias("open_at_end"))


def decision_by_app_type(spark: SparkSession, root: str) -> DataFrame:
    e = _distinct_url_records(enriched(spark, root), False)
    return e.groupBy("app_type", "decision").agg(F.count(F.lit(1)).alias("n_records"))


def proposal_word_counts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    e = _distinct_url_records(enriched(spark, root), True).where(F.col("description").isNotNull())
    words = e.select(
        "council", F.explode(F.transform(F.regexp_extract_all("description", F.lit(r"(\p{L}+)"), 1), F.lower)).alias("word")
    )
    counts = words.groupBy("council", "word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    w = Window.partitionBy("council").orderBy(F.desc("n_occurrences"), "word")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def decision_precedents(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every undecided application the ``k`` decided ones of its council
    with the most similar proposals, and how they were decided."""
    e = materialize(_distinct_url_records(search_records(spark, root), True).select(
        "council", "url", "description", "decision", "decision_date"), "proposals")
    return precedents(e.where("decision IS NULL AND decision_date IS NULL"), e.where("decision IS NOT NULL"), k)


def decision_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per council, applications decided at another level than expected
    (for example expected delegated, decided by committee): one row per
    (council, expected level, actual level) pair that differ, counting
    distinct application urls."""
    e = _distinct_url_records(enriched(spark, root), True).where(
        F.col("url").isNotNull()
        & F.col("expected_decision_level").isNotNull()
        & F.col("actual_decision_level").isNotNull()
        & (F.col("expected_decision_level") != F.col("actual_decision_level"))
    )
    return e.groupBy("council", "expected_decision_level", "actual_decision_level").agg(
        F.count(F.lit(1)).alias("n_applications")
    )


def planning_report(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per council: totals, postcode coverage, decision counts and top five
    postcodes over the first ``n`` links of each search.  The three parts
    read one input, written once so the pages are parsed once."""
    e = materialize(
        addr.address_enrich(search_records(spark, root, lambda links: links.where(F.col("url_pos") <= n))).select(
            "council", "postcode", "decision"),
        "planning_report_input",
    )
    total = e.groupBy("council").agg(
        F.count(F.lit(1)).alias("_total"), F.count("postcode").alias("_with")
    )
    totals = total.select("council", F.inline(F.array(
        F.struct(F.lit("total").alias("metric"), F.lit(None).cast("string").alias("key"), F.col("_total").alias("n_rows")),
        F.struct(F.lit("with_postcode").alias("metric"), F.lit(None).cast("string").alias("key"), F.col("_with").alias("n_rows")),
    )))
    decisions = (
        e.where(F.col("decision").isNotNull()).groupBy("council", "decision").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("council", F.lit("decision").alias("metric"), F.col("decision").alias("key"), "n_rows")
    )
    pcs = e.where(F.col("postcode").isNotNull()).groupBy("council", "postcode").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("council").orderBy(F.desc("n_rows"), "postcode")
    top = pcs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 5).select(
        "council", F.lit("top_postcode").alias("metric"), F.col("postcode").alias("key"), "n_rows"
    )
    return totals.unionByName(decisions).unionByName(top)


def applications_csv_sink(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Export each council's enriched records to its own CSV output."""
    run_ts = run_ts or datetime(2024, 1, 1, 0, 0, 0)
    out = run_folder(spark, "exports")
    return sinks.applications_csv(enriched(spark, root), out, run_ts)


# ---------------------------------------------------------------------------
# Crawl follow-up over summary attempts


def attempts_histogram(spark: SparkSession, root: str, max_retries: int = 3) -> DataFrame:
    t = Tables(spark, root)
    s = t.snapshots("summary", "url").distinct()
    w = first_successful_attempt(spark, root, max_retries).select("url", "attempt")
    outcome = F.coalesce(F.col("attempt").cast("string"), F.lit("none"))
    return s.join(w, "url", "left").groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("urls"))


def refetch_worklist(spark: SparkSession, root: str, max_retries: int = 3) -> DataFrame:
    """Requested urls still lacking a usable summary page, written for the
    next crawl run."""
    t = Tables(spark, root)
    wanted = t.url_lists.where(F.col("url").isNotNull()).select("url").distinct()
    won = first_successful_attempt(spark, root, max_retries).select("url")
    seen = t.snapshots("summary", "url", "attempt", "fetched_at").groupBy("url").agg(
        F.countDistinct("attempt").alias("attempts_made"), F.max("fetched_at").alias("last_fetched_at")
    )
    todo = wanted.join(won, "url", "left_anti").join(seen, "url", "left").select(
        "url",
        F.coalesce("attempts_made", F.lit(0)).cast("int").alias("attempts_made"),
        "last_fetched_at",
    )
    return sinks.write_table(todo, run_folder(spark, "refetch_worklist"))


def orphan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = S.postcode_search(t.searches, t.councils, t.snapshots("search")).select("url")
    listed = t.url_lists.select("url")
    requested = links.unionByName(listed).where(F.col("url").isNotNull()).distinct()
    s = t.snapshots("summary", "url", "attempt")
    return (
        s.join(requested, "url", "left_anti")
        .groupBy("url")
        .agg(F.countDistinct("attempt").cast("int").alias("n_attempts"))
    )


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per search: resolved?, pages captured and kept, links, good records."""
    t = Tables(spark, root)
    looked = S.council_url_lookup(t.searches, t.councils).select(
        "search_id", F.col("url").isNotNull().alias("resolved"))
    captured = t.snapshots("search", "search_id", "page_no").groupBy("search_id").agg(
        F.countDistinct("page_no").alias("pages_captured"))
    kept_pages = S.search_page_cutoff(S.search_pages(t.snapshots("search")))
    kept = kept_pages.groupBy("search_id").agg(F.count(F.lit(1)).alias("pages_kept"))
    found = S.kept_page_links(kept_pages, t.searches, t.councils)
    recs = A.application_records(found.select("search_id", "url_pos", "council", "url"), t.page_snapshots)
    links = recs.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("links"), F.count("reference").alias("records_ok"))
    out = looked.join(captured, "search_id", "left").join(kept, "search_id", "left").join(links, "search_id", "left")
    zero_unless = lambda c: F.when(F.col("resolved"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return out.select(
        "search_id", "resolved",
        F.coalesce("pages_captured", F.lit(0)).cast("long").alias("pages_captured"),
        zero_unless("pages_kept").alias("pages_kept"),
        zero_unless("links").alias("links"),
        zero_unless("records_ok").alias("records_ok"),
    )


# Reference SQL (DuckDB): tab urls of requested applications.
TAB_URL_DERIVE_SQL = """
SELECT DISTINCT application_url, replace(application_url, 'summary', 'details') AS details_url,
       replace(application_url, 'summary', 'neighbourComments') AS comments_url,
       replace(application_url, 'summary', 'neighbourComments') || '&neighbourCommentsPager.page=1' AS first_page_url
FROM comment_requests WHERE application_url IS NOT NULL
"""
