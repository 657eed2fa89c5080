"""Parsing of the date texts portals print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations as portals print them.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_LONG = rf"^({'|'.join(WEEKDAYS)}) ([0-9]{{2}}) ({'|'.join(MONTHS)}) ([0-9]{{4}})$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_UK = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_portal_date(c) -> Column:
    """Date from 'Ddd DD Mon YYYY' (weekday ignored), 'YYYY-MM-DD' or
    'DD/MM/YYYY'; NULL for any other text or an impossible date."""
    c = F.col(c) if isinstance(c, str) else c
    months = F.array(*[F.lit(m) for m in MONTHS])
    mon = F.array_position(months, F.regexp_extract(c, _LONG, 3))
    long_iso = F.format_string(
        "%s-%02d-%s", F.regexp_extract(c, _LONG, 4), mon, F.regexp_extract(c, _LONG, 2)
    )
    return (
        F.when(c.rlike(_LONG), F.try_to_date(long_iso, "yyyy-MM-dd"))
        .when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_UK), F.try_to_date(c, "dd/MM/yyyy"))
    )
