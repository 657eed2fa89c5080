"""Public comments: the page walk of each comment request as joins,
grouped minima and blocked running sums over page rows.

The walk reads page 1, 2, … of an application's comments tab, accepts
each comment whose text it has not seen before for the request, and stops
at the first page that is missing, failed, empty or adds nothing new.
Whether a comment is new depends only on earlier comments, so the job
first keeps the first comment per (request, text) across all pages, then
cuts pages off and numbers the survivors.  No step gathers a request's
comments into one task: de-duplication is a grouped minimum per text,
and only page-level rows (one per page) are ordered, a block of pages at
a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plansight.functions import text as tx
from plansight.functions import urls
from plansight.operators.extract import explode_comments, parallel_for_parse, parse_comment_pages
from plansight.operators.walk import walk_pages
from plansight.session import materialize

REQUEST = ("council", "app_id", "application_url")
_DATE_LABEL = "Comment submitted date:"


def comment_field_clean(raw: DataFrame) -> DataFrame:
    """Stored values from raw fields: 'None' for absent elements, outer
    brackets removed from the stance (no second strip), the date label
    removed from the date."""
    return raw.withColumns(
        {
            "comment_text": F.coalesce(F.col("raw_text"), F.lit("None")),
            "address": F.coalesce(F.col("raw_address"), F.lit("None")),
            "stance": F.coalesce(F.regexp_replace("raw_stance", r"\A[()]+|[()]+\z", ""), F.lit("None")),
            "date": F.coalesce(tx.ustrip(F.replace("raw_date", F.lit(_DATE_LABEL), F.lit(""))), F.lit("None")),
        }
    ).drop("raw_text", "raw_address", "raw_stance", "raw_date")


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUEST).dropDuplicates()


def parsed_comment_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed comments snapshots, html dropped.

    (snapshot_id, url, attempt, error, comments, base, page_no); ``comments``
    is NULL when the fetch gave no html.  Repeated deliveries of a snapshot
    are identical rows; :func:`usable_attempts` picks one by its grouped
    minimum, so they are not removed here (that would cost a shuffle of the
    parsed comments).
    """
    pages = snapshots.where(F.col("page_kind") == "comments").select(
        "snapshot_id", "url", "attempt", "error", "html"
    )
    return (
        parse_comment_pages(parallel_for_parse(pages))
        .withColumns({"base": urls.comment_page_base("url"), "page_no": urls.comment_page_no("url")})
        .where(F.col("base").isNotNull() & F.col("page_no").isNotNull())
    )


def usable_attempts(parsed: DataFrame) -> DataFrame:
    """Per comment page url: the lowest attempt whose error lacks '429'
    (ties by smallest snapshot_id), with its status.

    status: 'error' (error set or no html), 'empty' (no comment element) or
    'ok'.  Pages with only 429 attempts have no row: they count as missing.
    """
    ok = parsed.where(F.col("error").isNull() | ~F.col("error").contains("429"))
    best = (
        ok.groupBy("base", "page_no")
        .agg(F.min(F.struct("attempt", "snapshot_id", "error", "comments")).alias("_u"))
        .select("base", "page_no", "_u.*")
    )
    status = (
        F.when(F.col("error").isNotNull() | F.col("comments").isNull(), F.lit("error"))
        .when(F.size("comments") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return best.withColumn("status", status)


def request_pages(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Usable comment pages (from :func:`parsed_comment_pages` rows) joined
    to distinct requests on the comments-tab url."""
    reqs = distinct_requests(requests).withColumn("base", urls.comments_url("application_url"))
    return reqs.join(usable_attempts(parsed), "base").drop("base")


def page_comments(pages: DataFrame) -> DataFrame:
    """Cleaned comments of usable 'ok' pages: request, page_no, comment_pos, fields."""
    ok = pages.where(F.col("status") == "ok").select(*REQUEST, "page_no", "snapshot_id", "comments")
    return comment_field_clean(explode_comments(ok))


def comment_dedup(comments: DataFrame) -> DataFrame:
    """First comment per (request, comment_text) by (page_no, comment_pos),
    over all captured pages, with its other fields."""
    return (
        comments.groupBy(*REQUEST, "comment_text")
        .agg(F.min(F.struct("page_no", "comment_pos", "address", "stance", "date")).alias("_f"))
        .select(*REQUEST, "comment_text", "_f.*")
    )


def page_walk(pages: DataFrame, survivors: DataFrame) -> DataFrame:
    """Page rows of each request with the walk applied.

    Adds new_comments (first occurrences on the page), ``accepted`` (the page
    is read and adds comments), ``stop`` (the walk ends here) and
    ``offset`` (comments accepted on earlier pages).  Only page rows, one
    per page, take part (see :mod:`plansight.operators.walk`).
    """
    new = survivors.groupBy(*REQUEST, "page_no").agg(F.count(F.lit(1)).alias("new_comments"))
    p = pages.select(*REQUEST, "page_no", "status").join(new, [*REQUEST, "page_no"], "left").fillna(
        0, ["new_comments"]
    )
    good = (F.col("status") == "ok") & (F.col("new_comments") > 0)
    walked = walk_pages(p, list(REQUEST), ~good, F.col("new_comments"), "offset",
                        carry=("status", "new_comments"))
    return walked.withColumns(
        {"accepted": F.col("reached") & ~F.col("ends"), "stop": F.col("reached") & F.col("ends")}
    ).drop("ends")


class CommentWalk:
    """The comment walk of a set of requests over captured snapshots.

    Intermediate tables are built once and shared by the jobs that read
    them (accepted comments, counts, resume points, page cutoffs).
    """

    def __init__(self, requests: DataFrame, snapshots: DataFrame | None = None, parsed: DataFrame | None = None):
        """``snapshots`` are raw page snapshots; alternatively ``parsed`` are
        comment pages already parsed by :func:`parsed_comment_pages`."""
        self.requests = distinct_requests(requests)
        if parsed is None:
            parsed = parsed_comment_pages(snapshots)
        # The usable pages feed the comments, the walk and the reports; they
        # are parsed and written once rather than parsed again per branch.
        self.pages = materialize(request_pages(self.requests, parsed), "comment_pages")
        self.comments = page_comments(self.pages)
        self.survivors = comment_dedup(self.comments)
        self.walk = page_walk(self.pages, self.survivors)

    def accepted(self) -> DataFrame:
        """Accepted comments with page_no, comment_pos and comment_id."""
        acc = self.walk.where("accepted").select(*REQUEST, "page_no", "offset")
        rows = self.survivors.join(acc, [*REQUEST, "page_no"])
        w = Window.partitionBy(*REQUEST, "page_no").orderBy("comment_pos")
        n = F.col("offset") + F.row_number().over(w)
        return rows.withColumn("comment_id", F.concat_ws("_", F.col("app_id"), n.cast("string")))

    def application_comments(self) -> DataFrame:
        return self.accepted().select(
            "council", "comment_id", "app_id", "address", "stance", "date", "comment_text"
        )

    def counts(self) -> DataFrame:
        """Accepted comments per distinct request, zero included."""
        n = (
            self.walk.where("accepted")
            .groupBy(*REQUEST)
            .agg(F.sum("new_comments").alias("n_comments"))
        )
        return self.requests.join(n, list(REQUEST), "left").select(
            *REQUEST, F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments")
        )

    def resume_points(self) -> DataFrame:
        """Per request: the page where the walk stopped, why, and how many
        comments it accepted before."""
        # A walk has one stop row at most, so the maxima pick its values.
        reason = F.when(F.col("status") == "ok", F.lit("no_new")).otherwise(F.col("status"))
        ends = self.walk.where("accepted OR stop").groupBy(*REQUEST).agg(
            F.max(F.when(F.col("stop"), F.col("page_no"))).alias("_stop_page"),
            F.max(F.when(F.col("stop"), reason)).alias("_reason"),
            F.max(F.when(F.col("accepted"), F.col("page_no"))).alias("_last"),
            F.sum(F.when(F.col("accepted"), F.col("new_comments"))).alias("_acc"),
        )
        return self.requests.join(ends, list(REQUEST), "left").select(
            *REQUEST,
            F.coalesce("_stop_page", F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("stop_page"),
            F.coalesce("_reason", F.lit("missing")).alias("reason"),
            F.coalesce("_acc", F.lit(0)).cast("long").alias("accepted"),
        )

    def page_cutoff(self) -> DataFrame:
        """Read pages that added comments, with the number of new comments."""
        return self.walk.where("accepted").select(
            *REQUEST, "page_no", F.col("new_comments").cast("long").alias("new_comments")
        )

    def ids(self) -> DataFrame:
        return self.accepted().select("council", "app_id", "page_no", "comment_pos", "comment_id")
