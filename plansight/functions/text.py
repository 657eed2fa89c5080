"""Text expressions shared by the address, search and comment jobs.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and the regex class \s treat as whitespace
# (for str patterns), written as a Java regex character class.  Spark's
# trim() only removes spaces and Java's \s misses the no-break space, so the
# class is spelled out.
WS = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)

# UK postcode: 1-2 letters, a digit, an optional letter or digit, an optional
# single whitespace character, a digit and two letters; any case, ASCII only.
POSTCODE = rf"[A-Za-z]{{1,2}}[0-9][A-Za-z0-9]?{WS}?[0-9][A-Za-z]{{2}}"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's str.strip())."""
    return F.regexp_replace(col_(c), rf"\A{WS}+|{WS}+\z", "")


def collapse_ws(c) -> Column:
    """Collapse whitespace runs to one space and strip the ends."""
    return ustrip(F.regexp_replace(col_(c), rf"{WS}+", " "))


def is_blank(c) -> Column:
    """True for NULL, '' and strings made only of Unicode whitespace."""
    c = col_(c)
    return F.coalesce(c.isNull() | (ustrip(c) == F.lit("")), F.lit(True))


def postcode_extract(c) -> Column:
    """First UK postcode in the text, upper-cased, with U+0020 spaces removed
    and one space put before the last three characters; NULL when none."""
    m = F.upper(F.replace(F.regexp_substr(col_(c), F.lit(POSTCODE)), F.lit(" "), F.lit("")))
    return F.concat(m.substr(F.lit(1), F.length(m) - 3), F.lit(" "), F.substring(m, -3, 3))


def postcode_spaced(c) -> Column:
    """An extracted postcode with no blank but the one before its last three characters."""
    bare = F.regexp_replace(col_(c), WS, "")
    return F.concat(F.left(bare, F.length(bare) - 3), F.lit(" "), F.right(bare, F.lit(3)))


def postcode_validate(c) -> Column:
    """True when the stripped text starts with a UK postcode; anything may follow."""
    return F.coalesce(ustrip(col_(c)).rlike(rf"\A{POSTCODE}"), F.lit(False))


def postcode_is_whole(c) -> Column:
    """True when the stripped text is, as a whole, one UK postcode."""
    return F.coalesce(ustrip(col_(c)).rlike(rf"\A{POSTCODE}\z"), F.lit(False))


def address_clean(c) -> Column:
    """Normalise whitespace and commas: NULL or '' gives ''; otherwise strip,
    collapse whitespace runs, write each comma as ', ' and trim outer commas
    and spaces.  Case is kept."""
    s = F.regexp_replace(ustrip(col_(c)), rf"{WS}+", " ")
    s = F.regexp_replace(s, " ?, ?", ", ")
    return F.coalesce(F.btrim(s, F.lit(", ")), F.lit(""))


def address_parts(c) -> Column:
    """Parts of the stripped address split on runs of commas and newlines,
    each stripped, blank parts dropped."""
    parts = F.split(ustrip(col_(c)), r"[,\n]+")
    return F.filter(F.transform(parts, ustrip), lambda p: p != F.lit(""))


def address_street(parts: Column) -> Column:
    return F.try_element_at(parts, F.lit(1))


def address_city(parts: Column) -> Column:
    return F.when(F.size(parts) > 2, F.element_at(parts, -2))


def lower_key(c) -> Column:
    """Lower-cased text used as a comparison key."""
    return F.lower(col_(c))
