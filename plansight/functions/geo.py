"""Great-circle distance as a built-in column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the haversine formula.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is clamped to [0, 1] so rounding never produces NaN; NULL or NaN
    in any input gives NULL.  Out-of-range degrees are used as given.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)]
    bad = F.lit(False)
    for c in cols:
        bad = bad | c.isNull() | F.isnan(c)
    p1, l1, p2, l2 = (F.radians(c) for c in cols)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    km = F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    return F.when(~bad, km)
