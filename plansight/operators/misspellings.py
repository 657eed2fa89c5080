"""Texts that differ by a few typed characters.

A text is cut into one segment more than edits are allowed.  Edits can touch only
so many segments, so two texts within the limit have one segment in common, at
almost the same place (Li, Deng, Wang and Feng, Pass-Join, 2011).  Texts meet on
such segments by a plain equi-join, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _segment(i: int, edits: int, length) -> tuple:
    """Start, from 0, and length of segment ``i`` of a text."""
    start = F.floor(length * i / (edits + 1))
    return start, F.floor(length * (i + 1) / (edits + 1)) - start


def misspelt_pairs(rows: DataFrame, row_id: str, text: str, edits: int = 2) -> DataFrame:
    """(id_a, id_b, edits) of all rows whose texts become one another by 1 to
    ``edits`` insertions, deletions or replacements of a character, and hold the
    same digits in the same order.

    ``rows`` has each text once; id_a is the smaller id."""
    digits = F.regexp_replace("key", "[^0-9]", "")
    texts = rows.select(F.col(row_id).alias("id"), F.col(text).alias("key")).withColumns({"digits": digits, "length": F.length("key")})
    # Digits are part of the meeting place, which keeps the houses of a street apart.
    meeting = lambda i, length, start, size: F.xxhash64("digits", F.lit(i), length, F.substring(F.col("key"), start + 1, size))
    segments, guesses = [], []
    for i in range(edits + 1):
        start, size = _segment(i, edits, F.col("length"))
        segments.append(meeting(i, F.col("length"), start, size))
        for shorter in range(edits + 1):
            length = F.col("length") - shorter
            start, size = _segment(i, edits, length)
            # Before the first common segment there are at most i edits, and after it at most the others.
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                fits = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.col("length"))
                guesses.append(F.when(fits, meeting(i, length, start + shift, size)))
    held = texts.select("id", "key", "digits", F.explode(F.array_distinct(F.array(*segments))).alias("place")).toDF("a", "key_a", "digits_a", "place")
    tried = texts.select("id", "key", "digits", F.explode(F.array_distinct(F.array_compact(F.array(*guesses)))).alias("place")).toDF(
        "b", "key_b", "digits_b", "place")
    distance = F.levenshtein("key_a", "key_b", edits)
    return (tried.join(held, "place").where(F.expr("a <> b AND digits_a = digits_b"))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), distance.alias("edits"))
            .where(F.col("edits") > 0).distinct())
