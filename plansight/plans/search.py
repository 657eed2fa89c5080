"""Registry and search-walk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight.functions import text as tx
from plansight.operators import extract as X
from plansight.operators import search as S
from plansight.session import run_folder
from plansight.sources import sinks
from plansight.sources.tables import Tables


def council_registry_scan(spark: SparkSession, root: str) -> DataFrame:
    """The registry as stored, with ``is_first`` on the winning row per name."""
    c = Tables(spark, root).councils
    first = S.registry_first(c).select(F.col("council").alias("_c"), F.col("row_pos").alias("_first"))
    return c.join(first, c["council"] == first["_c"], "left").select(
        "council", "url", "row_pos", F.coalesce(F.col("row_pos") == F.col("_first"), F.lit(False)).alias("is_first")
    )


def council_registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Council names listed more than once, with the winning url."""
    return (
        S.registry_first(Tables(spark, root).councils)
        .where(F.col("n_rows") >= 2)
        .select("council", F.col("n_rows").cast("long"), F.col("url").alias("winning_url"))
    )


def council_url_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Portal url of every search's council, first registry row winning."""
    t = Tables(spark, root)
    return S.council_url_lookup(t.searches, t.councils)


def search_request_validate(spark: SparkSession, root: str) -> DataFrame:
    """Status of every search request; rejected requests are written to a
    quarantine folder, accepted ones to a folder of searches to run."""
    t = Tables(spark, root)
    looked = S.council_url_lookup(t.searches, t.councils).select("search_id", "url")
    s = t.searches.join(looked, "search_id", "left")
    status = (
        F.when(F.col("url").isNull(), F.lit("unknown_council"))
        .when(tx.is_blank("postcode"), F.lit("no_postcode"))
        .when(~tx.postcode_is_whole("postcode"), F.lit("bad_postcode"))
        .otherwise(F.lit("ok"))
    )
    out = run_folder(spark, "search_request_validate")
    checked = sinks.write_table(s.withColumn("status", status), out + "/checked")
    sinks.write_table(checked.where(F.col("status") != "ok"), out + "/quarantine")
    sinks.write_table(checked.where(F.col("status") == "ok").drop("status", "url"), out + "/accepted")
    return checked.select("search_id", "status")


def search_link_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.search_link_extract(Tables(spark, root).snapshots("search"))


def next_page_detect(spark: SparkSession, root: str) -> DataFrame:
    return X.next_page_detect(Tables(spark, root).snapshots("search"))


def search_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    pages = S.search_pages(Tables(spark, root).snapshots("search"))
    return S.search_page_cutoff(pages).select("search_id", "page_no", "snapshot_id")


def postcode_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.postcode_search(t.searches, t.councils, t.snapshots("search"))


def postcode_search(spark: SparkSession, root: str) -> DataFrame:
    """Ordered links of every resolved search, written as application_urls."""
    links = postcode_links(spark, root)
    return sinks.write_table(links, run_folder(spark, "application_urls"))


def search_link_count(spark: SparkSession, root: str) -> DataFrame:
    """Links per kept page of each resolved search and the running total."""
    t = Tables(spark, root)
    kept = S.search_page_cutoff(S.search_pages(t.snapshots("search")))
    resolved = S.resolve_searches(t.searches, t.councils).select("search_id")
    n = F.size("links").cast("long")
    return kept.join(resolved, "search_id").select(
        "search_id", "page_no", n.alias("n_links"), (F.col("links_before") + n).alias("total")
    )


def first_n_urls(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` links of each resolved search."""
    return postcode_links(spark, root).where(F.col("url_pos") <= n).select("search_id", "url_pos", "url")


def duplicate_application_links(spark: SparkSession, root: str) -> DataFrame:
    """Links listed more than once across all search results."""
    return (
        postcode_links(spark, root)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("search_id").alias("n_searches"))
        .where(F.col("n_links") >= 2)
    )


def search_walk_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resolved searches whose captured walk ended early, with the page to fetch next."""
    t = Tables(spark, root)
    pages = S.search_pages(t.snapshots("search"))
    kept = S.search_page_cutoff(pages)
    last = kept.groupBy("search_id").agg(
        F.max(F.struct("page_no", "has_html", "has_next")).alias("_l")
    )
    captured = pages.select(F.col("search_id").alias("_sid"), F.col("page_no").alias("_next_no"))
    resolved = S.resolve_searches(t.searches, t.councils).select("search_id")
    r = resolved.join(last, "search_id", "left")
    r = r.withColumn("_want", F.col("_l.page_no") + 1)
    r = r.join(captured, (r["search_id"] == captured["_sid"]) & (r["_want"] == captured["_next_no"]), "left")
    nxt = (
        F.when(F.col("_l").isNull(), F.lit(1))
        .when(~F.col("_l.has_html"), F.col("_l.page_no"))
        .when(F.col("_l.has_next") & F.col("_next_no").isNull(), F.col("_want"))
    )
    return r.select("search_id", nxt.cast("int").alias("next_page")).where(F.col("next_page").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the registry and request checks.

_WS = tx.WS


def _name_sql(c: str) -> str:
    return "regexp_replace(lower(" + c + r"), '\A" + _WS + "+|" + _WS + r"+\z', '', 'g')"


_FIRST = "SELECT council, arg_min(url, row_pos) AS url, min(row_pos) AS row_pos, count(*) AS n_rows FROM councils WHERE council IS NOT NULL GROUP BY council"

COUNCIL_REGISTRY_SCAN_SQL = f"""
WITH f AS ({_FIRST})
SELECT c.council, c.url, c.row_pos, coalesce(c.row_pos = f.row_pos, false) AS is_first
FROM councils c LEFT JOIN f ON c.council = f.council
"""

COUNCIL_REGISTRY_CONFLICTS_SQL = f"SELECT council, n_rows, url AS winning_url FROM ({_FIRST}) WHERE n_rows >= 2"

COUNCIL_URL_LOOKUP_SQL = f"""
WITH f AS ({_FIRST})
SELECT s.search_id, s.council, f.url FROM searches s LEFT JOIN f ON {_name_sql('s.council')} = f.council
"""

SEARCH_REQUEST_VALIDATE_SQL = f"""
WITH l AS ({COUNCIL_URL_LOOKUP_SQL})
SELECT s.search_id,
  CASE WHEN l.url IS NULL THEN 'unknown_council'
       WHEN s.postcode IS NULL OR regexp_matches(s.postcode, '\\A{_WS}*\\z') THEN 'no_postcode'
       WHEN NOT regexp_matches(regexp_replace(s.postcode, '\\A{_WS}+|{_WS}+\\z', '', 'g'), '\\A{tx.POSTCODE}\\z')
            THEN 'bad_postcode'
       ELSE 'ok' END AS status
FROM searches s JOIN l USING (search_id)
"""
