"""Registry lookup and the walk over captured search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.functions import text as tx
from plansight.operators.extract import parse_search_pages, parallel_for_parse
from plansight.operators.walk import walk_pages
from plansight.session import materialize


def registry_first(councils: DataFrame) -> DataFrame:
    """One row per registry council string: the row with the smallest row_pos.

    The registry is a few rows; Spark broadcasts it in joins when its
    measured size is under the broadcast threshold and sort-merges it
    otherwise.
    """
    return (
        councils.where(F.col("council").isNotNull())
        .groupBy("council")
        .agg(F.min(F.struct("row_pos", "url")).alias("_w"), F.count(F.lit(1)).alias("n_rows"))
        .select("council", F.col("_w.url").alias("url"), F.col("_w.row_pos").alias("row_pos"), "n_rows")
    )


def requested_name(c) -> F.Column:
    """The council name as the crawler looks it up: lower-cased, stripped."""
    return tx.ustrip(F.lower(tx.col_(c)))


def council_url_lookup(searches: DataFrame, councils: DataFrame) -> DataFrame:
    """(search_id, council, url): the url of the first registry row whose
    council equals the search's stripped, lower-cased name; NULL if none."""
    reg = registry_first(councils).select(F.col("council").alias("_reg"), F.col("url").alias("url"))
    s = searches.select("search_id", "council", requested_name("council").alias("_name"))
    return s.join(reg, s["_name"] == reg["_reg"], "left").select("search_id", "council", "url")


def resolve_searches(searches: DataFrame, councils: DataFrame) -> DataFrame:
    """Searches whose council is in the registry: (search_id, council, url,
    postcode) with the registry's council name."""
    reg = registry_first(councils).select(F.col("council").alias("_reg"), "url")
    s = searches.select("search_id", "postcode", requested_name("council").alias("_name"))
    return s.join(reg, s["_name"] == reg["_reg"], "inner").select(
        "search_id", F.col("_reg").alias("council"), "url", "postcode"
    )


def search_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed search result pages, one per (search_id, page_no).

    Returns (search_id, page_no, snapshot_id, has_html, links, has_next).
    A page captured more than once keeps its lowest attempt, then the
    smallest snapshot_id.  The walk and its reports read these rows more
    than once, so they are parsed and written once to the work folder.
    """
    pages = snapshots.where(
        (F.col("page_kind") == "search") & F.col("search_id").isNotNull() & (F.col("page_no") >= 1)
    ).select("snapshot_id", "search_id", "page_no", "attempt", "url", F.col("html").isNotNull().alias("has_html"), "html")
    parsed = parse_search_pages(parallel_for_parse(pages))
    return materialize(
        parsed.groupBy("search_id", "page_no")
        .agg(F.min(F.struct("attempt", "snapshot_id", "has_html", "links", "has_next")).alias("_p"))
        .select("search_id", "page_no", "_p.snapshot_id", "_p.has_html",
                F.coalesce("_p.links", F.array().cast("array<string>")).alias("links"),
                F.coalesce("_p.has_next", F.lit(False)).alias("has_next")),
        "search_pages",
    )


def search_page_cutoff(pages: DataFrame) -> DataFrame:
    """Pages the walk reaches: page 1, then page p+1 while page p is kept and
    has an enabled Next; a gap ends the walk.

    Input rows are distinct per (search_id, page_no).  Adds
    ``links_before``, the links on earlier kept pages (see
    :mod:`plansight.operators.walk`).
    """
    walked = walk_pages(pages, ["search_id"], ~F.col("has_next"), F.size("links"), "links_before",
                        carry=("snapshot_id", "has_html", "links", "has_next"))
    return walked.where("reached").drop("ends", "reached")


def postcode_search(searches: DataFrame, councils: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ordered application links of every resolved search.

    (search_id, url_pos, council, page_no, url); url_pos numbers links from
    1 within the search in page then document order.  Numbering uses the
    per-page link counts, so link rows themselves are never sorted.
    """
    return kept_page_links(search_page_cutoff(search_pages(snapshots)), searches, councils)


def kept_page_links(kept: DataFrame, searches: DataFrame, councils: DataFrame) -> DataFrame:
    """The links of pages kept by :func:`search_page_cutoff`, for resolved
    searches, as :func:`postcode_search` returns them."""
    resolved = resolve_searches(searches, councils).select("search_id", "council")
    return (
        kept.join(resolved, "search_id")
        .select("search_id", "council", "page_no", "links_before", F.posexplode("links").alias("_lp", "url"))
        .select(
            "search_id",
            (F.col("links_before") + F.col("_lp") + 1).alias("url_pos"),
            "council",
            "page_no",
            "url",
        )
    )
