"""Crawl-health jobs over the snapshot table: scans, URL parts, failure
and rate-limit reports, late and repeated deliveries, and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight import schemas
from plansight.functions import urls
from plansight.operators import changes
from plansight.session import run_folder
from plansight.sources.tables import Tables, once_per_id

# Phrases that show a portal limiting the crawler, matched in lower-cased
# page source, markup and comments included.
RATE_LIMIT_PHRASES = ("too many requests", "rate limit", "temporarily blocked")

SNAPSHOT_COLUMNS = [f.split()[0] for f in schemas.PAGE_SNAPSHOTS.split(", ")]
META_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "html"]


def rate_limited(html="html") -> F.Column:
    h = F.lower(F.col(html) if isinstance(html, str) else html)
    hit = F.lit(False)
    for p in RATE_LIMIT_PHRASES:
        hit = hit | h.contains(p)
    return F.coalesce(hit, F.lit(False))


def limited(html="html", error="error") -> F.Column:
    """Rate limited by page source, or an error naming HTTP 429."""
    return rate_limited(html) | F.coalesce(F.col(error).contains("429"), F.lit(False))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> F.Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def page_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed on application and comment pages between captures."""
    return changes.page_changes(Tables(spark, root).page_snapshots.where(~limited()))


def page_snapshot_scan(spark: SparkSession, root: str, kind: str = "summary") -> DataFrame:
    """Snapshots of one page kind (exact spelling), each snapshot_id once."""
    return once_per_id(Tables(spark, root).snapshots(kind), "snapshot_id").select(*SNAPSHOT_COLUMNS)


def _small(spark: SparkSession, root: str, *extra: F.Column) -> DataFrame:
    """Snapshot metadata plus derived columns, html dropped, one row per id."""
    s = Tables(spark, root).page_snapshots
    return s.select(*META_COLUMNS, *extra).dropDuplicates(["snapshot_id"])


def rate_limit_flag(spark: SparkSession, root: str) -> DataFrame:
    return _small(spark, root, rate_limited().alias("rate_limited")).select(
        "snapshot_id", "page_kind", "url", "rate_limited")


def snapshot_url_parse(spark: SparkSession, root: str) -> DataFrame:
    """Host, tab, application key and comment page of every snapshot url;
    all four NULL when the url is NULL or not an absolute URL."""
    s = Tables(spark, root).page_snapshots.select("snapshot_id", "url").dropDuplicates(["snapshot_id"])
    ok = urls.is_absolute("url")
    return s.select(
        "snapshot_id",
        F.when(ok, urls.url_host("url")).alias("host"),
        F.when(ok, urls.query_param("url", "activeTab")).alias("tab"),
        F.when(ok, urls.query_param("url", "keyVal")).alias("key_val"),
        F.when(ok, urls.query_param("url", urls.COMMENT_PAGER).try_cast("int")).alias("comment_page"),
    )


def crawl_health_by_council(spark: SparkSession, root: str) -> DataFrame:
    s = _small(spark, root, rate_limited().alias("rate_limited"))
    return s.groupBy("council", "page_kind").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("error").alias("errors"),
        F.count(F.when(F.col("rate_limited"), 1)).alias("rate_limited"),
        F.countDistinct("url").alias("distinct_urls"),
    )


def rate_limited_share_daily(spark: SparkSession, root: str) -> DataFrame:
    s = _small(spark, root, limited().alias("limited")).where(F.col("fetched_at").isNotNull())
    return (
        s.groupBy("council", utc_day("fetched_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("limited"), 1)).alias("limited"))
        .withColumn("share", F.col("limited") / F.col("pages"))
    )


def snapshot_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).page_snapshots.select("snapshot_id", "page_kind")
    return (
        s.groupBy("snapshot_id")
        .agg(F.min("page_kind").alias("page_kind"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_snapshot_report(spark: SparkSession, root: str, threshold_s: int = 3600) -> DataFrame:
    s = _small(spark, root)
    diff = F.unix_micros("loaded_at") - F.unix_micros("fetched_at")
    return s.where(diff > F.lit(threshold_s * 1_000_000)).select(
        "snapshot_id", "page_kind", "council", F.floor(diff / 1_000_000).cast("long").alias("delay_seconds")
    )


def html_size_profile(spark: SparkSession, root: str) -> DataFrame:
    s = _small(spark, root, F.length("html").alias("_chars"))
    return s.groupBy("page_kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("_chars").alias("with_html"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("total_chars"),
        F.max("_chars").cast("long").alias("max_chars"),
    )


def invalid_reason() -> F.Column:
    """Why a snapshot row cannot be landed, or NULL when it is valid."""
    search = F.col("page_kind") == "search"
    has_keys = F.col("search_id").isNotNull() & F.col("page_no").isNotNull()
    no_keys = F.col("search_id").isNull() & F.col("page_no").isNull()
    return (
        F.when(~F.coalesce(F.col("page_kind").isin(*schemas.PAGE_KINDS), F.lit(False)), F.lit("unknown_page_kind"))
        .when(F.col("url").isNull(), F.lit("missing_url"))
        .when(~F.coalesce(F.col("attempt") >= 1, F.lit(False)), F.lit("bad_attempt"))
        .when(F.col("html").isNull() & F.col("error").isNull(), F.lit("no_content"))
        .when(F.col("fetched_at").isNull(), F.lit("missing_fetched_at"))
        .when(search & ~has_keys, F.lit("search_without_keys"))
        .when(~search & ~no_keys, F.lit("keys_on_non_search"))
    )


def land_snapshots(rows: DataFrame, out: str) -> DataFrame:
    """Split rows, read from Parquet files, into a clean table (valid, once per
    snapshot_id, partitioned by page_kind) and a quarantine table with reasons."""
    checked = rows.withColumn("reason", invalid_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(out + "/quarantine")
    clean = once_per_id(checked.where(F.col("reason").isNull()), "snapshot_id").drop("reason")
    clean.write.mode("overwrite").partitionBy("page_kind").parquet(out + "/clean")
    return rows.sparkSession.read.schema(rows.schema).parquet(out + "/clean").select(*META_COLUMNS)


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw snapshots: quarantine invalid rows, collapse repeated
    deliveries, write the clean table partitioned by page kind."""
    rows = Tables(spark, root).page_snapshots
    return land_snapshots(rows, run_folder(spark, "snapshot_ingest"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the snapshot-metadata reports.  Repeated
# deliveries are identical rows, so DISTINCT collapses them.

_LIMITED_SQL = " OR ".join(f"contains(lower(html), '{p}')" for p in RATE_LIMIT_PHRASES)
_DISTINCT_META = "SELECT DISTINCT " + ", ".join(META_COLUMNS) + ", coalesce(" + _LIMITED_SQL + ", false) AS rate_limited, length(html) AS chars FROM page_snapshots"

RATE_LIMIT_FLAG_SQL = f"SELECT snapshot_id, page_kind, url, rate_limited FROM ({_DISTINCT_META})"

CRAWL_HEALTH_BY_COUNCIL_SQL = f"""
SELECT council, page_kind, count(*) AS snapshots, count(error) AS errors,
       count(*) FILTER (WHERE rate_limited) AS rate_limited, count(DISTINCT url) AS distinct_urls
FROM ({_DISTINCT_META}) GROUP BY council, page_kind
"""

RATE_LIMITED_SHARE_DAILY_SQL = f"""
WITH s AS (SELECT *, rate_limited OR coalesce(contains(error, '429'), false) AS lim FROM ({_DISTINCT_META})
           WHERE fetched_at IS NOT NULL)
SELECT council, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS pages,
       count(*) FILTER (WHERE lim) AS limited, count(*) FILTER (WHERE lim) / count(*) AS share
FROM s GROUP BY 1, 2
"""

SNAPSHOT_REPEAT_REPORT_SQL = """
SELECT snapshot_id, min(page_kind) AS page_kind, count(*) AS copies FROM page_snapshots GROUP BY snapshot_id HAVING count(*) >= 2
"""

LATE_SNAPSHOT_REPORT_SQL = f"""
SELECT snapshot_id, page_kind, council, (epoch_us(loaded_at) - epoch_us(fetched_at)) // 1000000 AS delay_seconds
FROM ({_DISTINCT_META}) WHERE epoch_us(loaded_at) - epoch_us(fetched_at) > 3600000000
"""

HTML_SIZE_PROFILE_SQL = f"""
SELECT page_kind, count(*) AS pages, count(chars) AS with_html, coalesce(sum(chars), 0) AS total_chars, max(chars) AS max_chars
FROM ({_DISTINCT_META}) GROUP BY page_kind
"""

PAGE_SNAPSHOT_SCAN_SQL = "SELECT DISTINCT " + ", ".join(SNAPSHOT_COLUMNS) + " FROM page_snapshots WHERE page_kind = 'summary'"

SNAPSHOT_INGEST_SQL = "SELECT DISTINCT " + ", ".join(META_COLUMNS) + """ FROM page_snapshots
WHERE page_kind IN ('search', 'summary', 'details', 'comments') AND url IS NOT NULL AND attempt >= 1
  AND (html IS NOT NULL OR error IS NOT NULL) AND fetched_at IS NOT NULL
  AND CASE WHEN page_kind = 'search' THEN search_id IS NOT NULL AND page_no IS NOT NULL
           ELSE search_id IS NULL AND page_no IS NULL END
"""

# URL parts by splitting strings rather than by the job's regular expressions:
# the authority runs from '://' to the first '/', '?' or '#', loses any user
# part before '@' and any port; parameters are '&'-separated pairs of the
# query string, first match wins.
SNAPSHOT_URL_PARSE_SQL = """
WITH u AS (
  SELECT DISTINCT snapshot_id, url,
         coalesce(regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]'), false) AS ok
  FROM page_snapshots),
a AS (
  SELECT *, regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*') AS auth,
         CASE WHEN strpos(url, '?') > 0 AND (strpos(url, '#') = 0 OR strpos(url, '?') < strpos(url, '#'))
              THEN split_part(substr(url, strpos(url, '?') + 1), '#', 1) END AS q
  FROM u),
h AS (
  SELECT *, CASE WHEN contains(auth, '@') THEN substr(auth, strpos(auth, '@') + 1) ELSE auth END AS hp,
         string_split(q, '&') AS pairs
  FROM a),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(hp, '^\\[[^\\]]*\\]') THEN regexp_extract(hp, '^\\[[^\\]]*\\]') ELSE split_part(hp, ':', 1) END AS host0,
    list_filter(pairs, lambda x: starts_with(x, 'activeTab='))[1] AS tab_pair,
    list_filter(pairs, lambda x: starts_with(x, 'keyVal='))[1] AS key_pair,
    list_filter(pairs, lambda x: starts_with(x, 'neighbourCommentsPager.page='))[1] AS page_pair
  FROM h)
SELECT snapshot_id,
       CASE WHEN ok AND host0 <> '' THEN lower(host0) END AS host,
       CASE WHEN ok THEN substr(tab_pair, length('activeTab=') + 1) END AS tab,
       CASE WHEN ok THEN substr(key_pair, length('keyVal=') + 1) END AS key_val,
       CASE WHEN ok THEN TRY_CAST(substr(page_pair, length('neighbourCommentsPager.page=') + 1) AS INTEGER) END AS comment_page
FROM p
"""
