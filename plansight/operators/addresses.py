"""Address jobs: postcode extraction and validation, cleaning, parsing,
enrichment and de-duplication.  All are built-in expressions; enrichment
adds columns in one projection with no shuffle."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.functions import text as tx

log = logging.getLogger(__name__)

ENRICH_COLUMNS = ("postcode", "street", "city", "cleaned_address")


def address_enrich(df: DataFrame, address_column: str = "address") -> DataFrame:
    """Add postcode, street, city and cleaned_address computed from
    ``address_column``; existing columns of those names are replaced.

    A NULL address gives NULL postcode, street and city and '' for the
    cleaned address.  A frame without the column comes back unchanged.
    """
    if address_column not in df.columns:
        log.warning("column %r not found; frame returned unchanged", address_column)
        return df
    a = F.col(address_column)
    parts = tx.address_parts(a)
    return df.withColumns(
        {
            "postcode": tx.postcode_extract(a),
            "street": tx.address_street(parts),
            "city": tx.address_city(parts),
            "cleaned_address": tx.address_clean(a),
        }
    )


def locate(rows: DataFrame, postcode: str, points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``rows`` with the coordinates of column ``postcode``, NULL without a match.

    ``points`` lists (postcode, lat, lon), repeated rows being copies.  Blanks
    inside a postcode do not matter."""
    known = points.dropDuplicates(["postcode"]).select(
        F.col("postcode").alias("_point"), F.col("lat").alias(lat), F.col("lon").alias(lon))
    return rows.join(known, tx.postcode_spaced(postcode) == known["_point"], "left").drop("_point")


def address_dedup(df: DataFrame, pos: str = "pos", address: str = "address") -> DataFrame:
    """First original spelling of each address, keyed by its lower-cased
    cleaned form; empty keys dropped.

    One aggregation with map-side partial minima, so a hot address is
    combined before the shuffle.
    """
    key = tx.lower_key(tx.address_clean(F.col(address)))
    return (
        df.select(key.alias("_key"), F.struct(F.col(pos).alias("pos"), F.col(address).alias("address")).alias("_row"))
        .where(F.col("_key") != "")
        .groupBy("_key")
        .agg(F.min("_row").alias("_row"))
        .select("_row.pos", "_row.address")
    )
