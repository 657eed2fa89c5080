"""Address and distance jobs over the ``addresses`` and
``coordinate_pairs`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight.functions import geo
from plansight.functions import text as tx
from plansight.operators import addresses as ops
from plansight.operators import search as S
from plansight.operators.applications import application_table
from plansight.operators.hotspots import hotspots
from plansight.operators.misspellings import misspelt_pairs
from plansight.operators.nearest import nearest
from plansight.plans import applications as apps
from plansight.session import materialize
from plansight.sources.tables import Tables


def postcode_extract(spark: SparkSession, root: str) -> DataFrame:
    """First UK postcode of every address, normalised."""
    a = Tables(spark, root).addresses
    return a.select("pos", tx.postcode_extract("address").alias("postcode"))


def postcode_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of the postcode found in every address."""
    return ops.locate(postcode_extract(spark, root), "postcode", Tables(spark, root).postcode_points)


def address_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every address with whitespace and commas normalised."""
    a = Tables(spark, root).addresses
    return a.select("pos", tx.address_clean("address").alias("cleaned_address"))


def address_parse(spark: SparkSession, root: str) -> DataFrame:
    """Street (first part) and city (second-last of three or more parts)."""
    a = Tables(spark, root).addresses
    parts = tx.address_parts("address")
    return a.select("pos", tx.address_street(parts).alias("street"), tx.address_city(parts).alias("city"))


def postcode_validate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each address starts with a UK postcode once stripped."""
    a = Tables(spark, root).addresses
    return a.select("pos", "address", tx.postcode_validate("address").alias("valid"))


def address_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every address with postcode, street, city and cleaned address."""
    return ops.address_enrich(Tables(spark, root).addresses.select("pos", "address"))


def address_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First original spelling of every distinct cleaned, lower-cased address."""
    return ops.address_dedup(Tables(spark, root).addresses)


def misspelt_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct addresses that one or two typed characters set apart."""
    found = address_dedup(spark, root).withColumn("key", tx.lower_key(tx.address_clean("address")))
    return misspelt_pairs(found, "pos", "key").toDF("pos_a", "pos_b", "edits")


def _at_postcode(rows: DataFrame, t: Tables) -> DataFrame:
    """``rows`` with the coordinates of the postcode in their address."""
    return ops.locate(rows.withColumn("postcode", tx.postcode_extract("address")), "postcode", t.postcode_points)


def nearest_applications(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` planning applications closest to every address, by postcode."""
    t = Tables(spark, root)
    applications = _at_postcode(application_table(t.page_snapshots).select("url", "reference", "address"), t)
    addresses = materialize(_at_postcode(t.addresses, t).select("pos", "lat", "lon"), "located_addresses")
    return addresses.join(nearest(addresses, applications, "url", k, ("reference",)), ["lat", "lon"]).select(
        "pos", "rank", "url", "reference", "km")


def development_hotspots(spark: SparkSession, root: str, km: float = 0.5, least: int = 10) -> DataFrame:
    """Applications in places where ``least`` or more lie within ``km``, with
    the hotspot that each belongs to."""
    t = Tables(spark, root)
    return hotspots(_at_postcode(application_table(t.page_snapshots).select("url", "address"), t), "url", km, least)


def address_search_plan(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes of the listed addresses that are still to be searched, each with
    the council that handles most applications in its district (NULL if unknown)."""
    t = Tables(spark, root)
    code = lambda c: tx.postcode_spaced(tx.postcode_extract(c))
    district = F.substring_index("postcode", " ", 1)
    wanted = t.addresses.select(code("address").alias("postcode")).where("postcode IS NOT NULL").groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_addresses"))
    records = apps.search_records(spark, root).select("council", "url", code("address").alias("postcode")).where("postcode IS NOT NULL")
    counts = records.dropDuplicates(["council", "url"]).groupBy(district.alias("district"), "council").agg((-F.count(F.lit(1))).alias("n"))
    handled = counts.groupBy("district").agg(F.min(F.struct("n", "council")).alias("most")).select("district", "most.council")
    done = S.resolve_searches(t.searches, t.councils).select(code("postcode").alias("postcode"), "council").distinct()
    return wanted.withColumn("district", district).join(handled, "district", "left").join(
        done, ["postcode", "council"], "left_anti").select("postcode", "council", "n_addresses")


def haversine_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle km of every coordinate pair."""
    c = Tables(spark, root).coordinate_pairs
    return c.select("pair_id", geo.haversine_km("lat1", "lon1", "lat2", "lon2").alias("km"))


def distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, measured count, mean, max and min of the pair distances."""
    d = haversine_distance(spark, root)
    return d.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count("km").alias("n_measured"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
        F.min("km").alias("min_km"),
    )


def top_postcodes_approx(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Postcodes holding at least ``min_share`` of all extracted postcodes.

    One pass over the addresses: a grouped count with map-side partial
    counts (so a hot postcode is combined in each task before the shuffle),
    compared with the total computed in the same pass's grouping sets.
    Counts are exact, which is within any error bound.
    """
    pc = Tables(spark, root).addresses.select(tx.postcode_extract("address").alias("postcode")).where(
        F.col("postcode").isNotNull()
    )
    counts = pc.groupBy("postcode").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.col("total") * F.lit(min_share))
        .select("postcode", F.col("n").cast("double").alias("approx_count"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# stating what the address and distance jobs return.

_WS = tx.WS
_P = tx.POSTCODE


def _strip_sql(c: str) -> str:
    return "regexp_replace(" + c + r", '\A" + _WS + "+|" + _WS + r"+\z', '', 'g')"


def _clean_sql(c: str) -> str:
    inner = "regexp_replace(" + _strip_sql(c) + ", '" + _WS + "+', ' ', 'g')"
    return "coalesce(trim(regexp_replace(" + inner + ", ' ?, ?', ', ', 'g'), ', '), '')"


def _parts_sql(c: str) -> str:
    split = "string_split_regex(" + _strip_sql(c) + r", '[,\n]+')"
    return "list_filter(list_transform(" + split + ", lambda p: " + _strip_sql("p") + "), lambda p: p <> '')"


def _postcode_sql(c: str) -> str:
    m = "nullif(upper(replace(regexp_extract(" + c + ", '" + _P + "', 0), ' ', '')), '')"
    return f"CASE WHEN {m} IS NOT NULL THEN left({m}, length({m}) - 3) || ' ' || right({m}, 3) END"


POSTCODE_EXTRACT_SQL = f"SELECT pos, {_postcode_sql('address')} AS postcode FROM addresses"

ADDRESS_CLEAN_SQL = f"SELECT pos, {_clean_sql('address')} AS cleaned_address FROM addresses"

ADDRESS_PARSE_SQL = f"""
WITH p AS (SELECT pos, {_parts_sql('address')} AS parts FROM addresses)
SELECT pos, parts[1] AS street, CASE WHEN len(parts) > 2 THEN parts[-2] END AS city FROM p
"""

POSTCODE_VALIDATE_SQL = (
    f"SELECT pos, address, coalesce(regexp_matches({_strip_sql('address')}, '\\A{_P}'), false) AS valid "
    "FROM addresses"
)

ADDRESS_ENRICH_SQL = f"""
WITH p AS (SELECT pos, address, {_parts_sql('address')} AS parts FROM addresses)
SELECT pos, address, {_postcode_sql('address')} AS postcode, parts[1] AS street,
       CASE WHEN len(parts) > 2 THEN parts[-2] END AS city, {_clean_sql('address')} AS cleaned_address
FROM p
"""

ADDRESS_DEDUP_SQL = f"""
WITH k AS (SELECT pos, address, lower({_clean_sql('address')}) AS key FROM addresses)
SELECT min(pos) AS pos, arg_min(address, pos) AS address FROM k WHERE key <> '' GROUP BY key
"""

HAVERSINE_DISTANCE_SQL = """
WITH r AS (
  SELECT pair_id, lat1, lon1, lat2, lon2,
         pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2) AS a
  FROM coordinate_pairs)
SELECT pair_id,
       CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL
                 OR isnan(lat1) OR isnan(lon1) OR isnan(lat2) OR isnan(lon2) THEN NULL
            ELSE 6371.0 * 2 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0)))
       END AS km
FROM r
"""

DISTANCE_SUMMARY_SQL = f"""
WITH d AS ({HAVERSINE_DISTANCE_SQL})
SELECT count(*) AS n_pairs, count(km) AS n_measured, avg(km) AS mean_km, max(km) AS max_km, min(km) AS min_km FROM d
"""

TOP_POSTCODES_APPROX_SQL = f"""
WITH p AS ({POSTCODE_EXTRACT_SQL}), c AS (SELECT postcode, count(*) AS n FROM p WHERE postcode IS NOT NULL GROUP BY 1)
SELECT postcode, CAST(n AS DOUBLE) AS approx_count FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""
