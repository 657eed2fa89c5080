"""Comment jobs: the page walk, its reports and the comment store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plansight.functions import dates, geo
from plansight.functions import text as tx
from plansight.operators import addresses as addr
from plansight.operators import applications as A
from plansight.operators import comments as C
from plansight.operators import extract as X
from plansight.operators import graph, similarity, totals
from plansight.operators import search as S
from plansight.operators.groups import groups
from plansight.plans import applications as apps
from plansight.plans.crawl import utc_day
from plansight.session import materialize, run_folder
from plansight.sources import sinks
from plansight.sources.tables import Tables


def walk(spark: SparkSession, root: str) -> C.CommentWalk:
    t = Tables(spark, root)
    return C.CommentWalk(t.comment_requests, t.snapshots("comments"))


def accepted_comments(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).application_comments()


def comment_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.comment_extract(Tables(spark, root).snapshots("comments"))


def comment_field_clean(spark: SparkSession, root: str) -> DataFrame:
    return C.comment_field_clean(comment_extract(spark, root)).select(
        "snapshot_id", "comment_pos", "comment_text", "address", "stance", "date"
    )


def comment_dedup(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).survivors.select("council", "app_id", "page_no", "comment_pos", "comment_text")


def comment_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).page_cutoff()


def comment_id_assign(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).ids()


def application_comments(spark: SparkSession, root: str) -> DataFrame:
    return accepted_comments(spark, root)


def comment_count(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).counts()


def comment_crawl_resume(spark: SparkSession, root: str) -> DataFrame:
    return walk(spark, root).resume_points()


def stance_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return accepted_comments(spark, root).groupBy("council", "app_id", "stance").agg(
        F.count(F.lit(1)).alias("n_comments")
    )


def most_commented_applications(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` applications with most accepted comments (top-k, then ranked)."""
    counts = accepted_comments(spark, root).groupBy("council", "app_id").agg(F.count(F.lit(1)).alias("n_comments"))
    top = counts.orderBy(F.desc("n_comments"), "council", "app_id").limit(k)
    w = Window.orderBy(F.desc("n_comments"), "council", "app_id")
    return top.withColumn("rank", F.row_number().over(w))


def campaign_letters(spark: SparkSession, root: str, m: int = 3) -> DataFrame:
    c = accepted_comments(spark, root).where(~F.col("comment_text").isin("None", ""))
    pairs = c.select("comment_text", "council", "app_id").distinct()
    return (
        pairs.groupBy("comment_text")
        .agg(F.count(F.lit(1)).alias("n_applications"), F.countDistinct("council").alias("n_councils"))
        .where(F.col("n_applications") >= m)
    )


def commenter_key(c) -> F.Column:
    """Commenter identity: the cleaned, lower-cased address."""
    return tx.lower_key(tx.address_clean(c))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    k = commenter_key("address")
    return accepted_comments(spark, root).withColumn("address_key", F.when(~k.isin("", "none"), k))


def frequent_commenter_addresses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    pairs = _keyed(spark, root).where(F.col("address_key").isNotNull()).select(
        "address_key", "council", "app_id").distinct()
    counts = pairs.groupBy("address_key").agg(F.count(F.lit(1)).alias("n_applications"))
    return counts.orderBy(F.desc("n_applications"), "address_key").limit(k)


def commenter_groups(spark: SparkSession, root: str, m: int = 3) -> DataFrame:
    """Addresses that keep commenting on the same ``m`` or more applications."""
    place = F.to_json(F.struct("app_id", F.lower(tx.ustrip("council")).alias("council")))
    return groups(_keyed(spark, root).select(F.col("address_key").alias("member"), place.alias("place")), m).toDF(
        "commenters", "n_applications")


def comments_enriched(spark: SparkSession, root: str) -> DataFrame:
    e = addr.address_enrich(accepted_comments(spark, root))
    return e.select("council", "comment_id", "address", "postcode", "street", "city", "cleaned_address")


def _comments_found(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Accepted comments on the applications among the search records."""
    requests = materialize(records.where(F.col("reference").isNotNull()).select(
        "council", F.col("reference").alias("app_id"), F.col("url").alias("application_url")).distinct(), "found_applications")
    return C.CommentWalk(requests, Tables(spark, root).snapshots("comments")).accepted().select(
        "council", "application_url", "comment_id", "app_id", "address", "stance", "date", "comment_text")


def search_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every public comment on the applications that the searches find,
    written as a comments table."""
    return sinks.write_table(_comments_found(spark, root, apps.search_records(spark, root)), run_folder(spark, "search_comments"))


def opinion_by_decision(spark: SparkSession, root: str) -> DataFrame:
    """Per decision: applications, those with comments, objections, support, and
    applications where one of them prevails."""
    decided = materialize(apps.search_records(spark, root).where("reference IS NOT NULL AND decision IS NOT NULL").select(
        "council", "url", "reference", "decision").dropDuplicates(["council", "url"]), "decided_applications")
    stance = tx.ustrip("stance")
    said = _comments_found(spark, root, decided).groupBy("council", F.col("application_url").alias("url")).agg(
        F.count_if(stance == "Objects").alias("against"), F.count_if(stance == "Supports").alias("for"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias({"against": "objections", "for": "supports"}[c])
    return decided.join(said, ["council", "url"], "left").groupBy("decision").agg(
        F.count(F.lit(1)).alias("applications"), F.count("against").alias("commented"), total("against"), total("for"),
        F.count_if(F.col("against") > F.col("for")).alias("mostly_objecting"),
        F.count_if(F.col("for") > F.col("against")).alias("mostly_supporting"))


def comment_distances(spark: SparkSession, root: str) -> DataFrame:
    """How far each commenter lives from the site, by the two postcodes."""
    t = Tables(spark, root)
    w = walk(spark, root)
    sites = w.requests.select(F.col("application_url").alias("url")).distinct()
    sites = A.application_records(sites, A.pages_of(t.page_snapshots, sites)).select(
        F.col("url").alias("_url"), tx.postcode_extract("address").alias("site_postcode"))
    rows = w.accepted().select("council", "application_url", "comment_id", "stance",
                               tx.postcode_extract("address").alias("comment_postcode"))
    rows = rows.join(sites, F.col("application_url") == F.col("_url"), "left")
    rows = addr.locate(rows, "site_postcode", t.postcode_points, "_lat1", "_lon1")
    rows = addr.locate(rows, "comment_postcode", t.postcode_points, "_lat2", "_lon2")
    return rows.select("council", "application_url", "comment_id", "stance", "site_postcode", "comment_postcode",
                       geo.haversine_km("_lat1", "_lon1", "_lat2", "_lon2").alias("km"))


def comment_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Saved and current comments compared: kept, new, gone or unknown.

    A saved comment is gone only if all pages of its application were read."""
    w = walk(spark, root)
    name = F.lower(tx.ustrip("council")).alias("council")
    side = lambda rows, saved: rows.select(name, "app_id", "comment_text", F.lit(saved).alias("saved"))
    both = side(w.accepted(), False).union(side(Tables(spark, root).comment_store, True)).groupBy(
        "council", "app_id", "comment_text").agg(F.bool_or("saved").alias("saved"), F.bool_or(~F.col("saved")).alias("shown"))
    read = w.resume_points().groupBy(name, "app_id").agg(F.bool_and(F.col("reason").isin("empty", "no_new")).alias("complete"))
    status = (F.when(F.col("saved") & F.col("shown"), "kept").when(F.col("shown"), "new")
              .when(F.col("complete"), "gone").otherwise("unknown"))
    return both.join(read, ["council", "app_id"], "left").select("council", "app_id", "comment_text", status.alias("status"))


def stance_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per word, the comments of each stance that hold it and their log odds
    ratio; positive marks objections."""
    stance = tx.ustrip("stance")
    c = materialize(accepted_comments(spark, root).where(
        ~F.col("comment_text").isin("None", "") & stance.isin("Objects", "Supports")).select(
        (stance == "Objects").cast("long").alias("objects"),
        F.array_distinct(F.transform(F.regexp_extract_all("comment_text", F.lit(r"(\p{L}+)"), 1), F.lower)).alias("words")),
        "stance_words")
    objecting, comments = c.agg(F.coalesce(F.sum("objects"), F.lit(0)), F.count(F.lit(1))).first()
    log_odds = lambda n, total: F.log((F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5))
    return c.select("objects", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("objects").alias("n_objecting"), F.sum(1 - F.col("objects")).alias("n_supporting")).withColumn(
        "log_odds", log_odds("n_objecting", objecting) - log_odds("n_supporting", comments - objecting))


def comment_month_counts(spark: SparkSession, root: str) -> DataFrame:
    month = F.date_format(dates.parse_portal_date("date"), "yyyy-MM")
    return accepted_comments(spark, root).groupBy("council", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_comments")
    )


def comment_store_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored (council, app_id, comment_text), the earliest
    saved; the store is rewritten without repeats."""
    s = Tables(spark, root).comment_store
    one = (
        s.groupBy("council", "app_id", "comment_text")
        .agg(F.min(F.struct("saved_at", "comment_id", "address", "stance", "date")).alias("_s"))
        .select("council", "app_id", "comment_text", "_s.comment_id", "_s.address", "_s.stance", "_s.date", "_s.saved_at")
    )
    out = run_folder(spark, "comment_store")
    one.withColumn("_part", F.col("council")).write.mode("overwrite").partitionBy("_part").parquet(out)
    return spark.read.schema(one.schema).parquet(out).select(*one.columns)


def comments_sink(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Merge accepted comments into a copy of the stored comments."""
    run_ts = run_ts or datetime(2024, 1, 1, 0, 0, 0)
    store = run_folder(spark, "comment_store")
    sinks.write_store(Tables(spark, root).comment_store, store)
    return sinks.append_new_comments(accepted_comments(spark, root), store, run_ts)


def applications_with_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = (
        walk(spark, root).counts()
        .groupBy("application_url")
        .agg(F.sum("n_comments").alias("n_comments"))
    )
    e = apps.enriched(spark, root).select("search_id", "url_pos", "url", "reference")
    return e.join(counts, e["url"] == counts["application_url"], "left").select(
        "search_id", "url_pos", "url", "reference", F.col("n_comments").cast("long")
    )


def council_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per registry council: searches, links, records, postcodes, comments."""
    t = Tables(spark, root)
    reg = t.councils.select("council").where(F.col("council").isNotNull()).distinct()
    searches = S.resolve_searches(t.searches, t.councils).groupBy("council").agg(F.count(F.lit(1)).alias("searches"))
    found = S.postcode_search(t.searches, t.councils, t.snapshots("search"))
    links = found.groupBy("council").agg(F.count(F.lit(1)).alias("links"))
    records = A.application_records(found.select("search_id", "url_pos", "council", "url"), t.page_snapshots)
    recs = addr.address_enrich(records).where(F.col("reference").isNotNull()).groupBy("council").agg(
        F.count(F.lit(1)).alias("records_ok"), F.count("postcode").alias("with_postcode"))
    comments = accepted_comments(spark, root).select(S.requested_name("council").alias("council")).groupBy(
        "council").agg(F.count(F.lit(1)).alias("comments"))
    out = reg
    for part in (searches, links, recs, comments):
        out = out.join(part, "council", "left")
    cols = ["searches", "links", "records_ok", "with_postcode", "comments"]
    return out.select("council", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def distinct_commenters_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct commenter keys per council."""
    return _keyed(spark, root).groupBy("council").agg(
        F.approx_count_distinct("address_key", 0.01).cast("double").alias("approx_commenters")
    )


def saved_comment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Saved comments, and about how many comments, applications and commenters
    they cover, for every council, stance, both and all."""
    path, key = run_folder(spark, "saved_comment_totals"), commenter_key("address")
    totals.add_days(Tables(spark, root).comment_store, utc_day("saved_at"), F.when(~key.isin("", "none"), key), path)
    return totals.rolled_up(totals.stored_totals(spark, path))


def comment_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of comment length per council,
    from mergeable quantile sketches (rank error 1/10000)."""
    q = F.percentile_approx(F.length("comment_text"), [0.5, 0.9, 0.99], 10000)
    return accepted_comments(spark, root).groupBy("council").agg(q.alias("_q")).select(
        "council", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def near_duplicate_comments(spark: SparkSession, root: str) -> DataFrame:
    texts = accepted_comments(spark, root).groupBy("council", "comment_text").agg(
        F.min("comment_id").alias("text_id"))
    return similarity.near_duplicates(texts, "council", "text_id", "comment_text", threshold=0.8).select(
        "council", F.col("id_a"), F.col("id_b"))


def commenter_application_components(spark: SparkSession, root: str) -> DataFrame:
    # Node and edge tables both come from the accepted comments; build them once.
    k = materialize(_keyed(spark, root).select("council", "app_id", "address_key"), "commenter_keys")
    nodes = k.select("council", "app_id", F.concat_ws("|", "council", "app_id").alias("node")).distinct()
    edges = k.where(F.col("address_key").isNotNull()).select(
        F.concat_ws("|", "council", "app_id").alias("node"), F.col("address_key").alias("via")).distinct()
    comp = graph.bipartite_components(nodes.select("node"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(comp, "node").join(sizes, "component").select("council", "app_id", "component", "size")


# Reference SQL (DuckDB): the stored comment kept per (council, app_id, text).
COMMENT_STORE_DEDUP_SQL = """
SELECT council, app_id, comment_text, comment_id, address, stance, date, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY council, app_id, comment_text ORDER BY saved_at, comment_id) AS rn
  FROM comment_store) WHERE rn = 1
"""
