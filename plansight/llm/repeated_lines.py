"""Lines that many documents repeat.

A line's key is the line without blanks at its ends and with A to Z in
lower case.  Hashes of all keys are range-partitioned together with the
document, so even a line that most documents hold is spread over many
tasks, and sorted by document and position.  Hash aggregation then finds how
many documents hold a line and which one keeps it.  The result
is a compressed bitmap of kept lines for each document that loses any; the
texts themselves are not moved until somebody applies the bitmaps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plansight.llm.rows import free_names
from plansight.session import Scratch, materialize, ship_package

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def line_key(line: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), upper, upper.lower())


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, text_key, n_dropped, kept) for each document that loses lines.

    A line whose key has at least ``min_characters`` characters and is found
    in at least ``min_documents`` documents stays only in the largest
    ``doc_id`` holding it.  ``kept`` is the zlib-compressed bitmap of lines,
    first line in the lowest bit.  Rows with one id are one document; a null
    id is a document smaller than all others.  ``text_key`` (MD5) tells rows
    with one id and different texts apart.  Null and empty texts are one
    empty line.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with Scratch(spark, "repeated_lines") as scratch:
        found = docs.select(F.col(doc_id).alias("doc_id"), _text_key(F.col(text)).alias("text_key"),
                            F.posexplode(_lines(F.col(text))).alias("position", "line"))
        keyed = found.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_characters)
        # Written first: finding the ranges reads the rows once more.
        hashed = scratch.table(keyed.select(F.unhex(F.md5("line")).alias("line"), "doc_id", "position", "text_key"))
        ordered = scratch.table(hashed.repartitionByRange("line", "doc_id")
                                .sortWithinPartitions("line", F.desc("doc_id"), "position"))
        scratch.drop(hashed)
        # Hash aggregation: it does not rely on the order of the rows.
        repeated = scratch.table(
            ordered.select("line", "doc_id").distinct().groupBy("line")
            .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_documents).select("line", "keeper"))
        dropped = ordered.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))

        @F.pandas_udf("binary")
        def bitmap(positions: pd.Series) -> pd.Series:
            def pack(lost: np.ndarray) -> bytes:
                bits = np.ones((int(lost.max()) // 8 + 1) * 8, bool)
                bits[lost] = False
                return zlib.compress(np.packbits(bits, bitorder="little").tobytes())
            return positions.map(pack)

        return materialize(dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("lost"))
                           .select("doc_id", "text_key", F.size("lost").cast("long").alias("n_dropped"),
                                   bitmap("lost").alias("kept")), "keep_bitmaps")


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, kept: pd.Series) -> pd.Series:
    """The kept lines of each text, joined by newlines.  Lines after the end
    of the bitmap are kept."""
    def pick(text: str, kept: bytes | None) -> str:
        if kept is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8), bitorder="little")[:len(lines)]
        return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])
    return pd.Series([pick(t, k) for t, k in zip(text, kept)])


def drop_repeated_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the text reduced to its kept lines, and column
    ``n_dropped``; a null text becomes an empty one."""
    ship_package(docs.sparkSession)
    (key,) = free_names(docs, "text_key")
    marked = docs.withColumn(key, _text_key(F.col(text))).alias("d").join(
        bitmaps.alias("b"), (F.col(f"d.{key}") == F.col("b.text_key"))
        & F.col(f"d.`{doc_id}`").eqNullSafe(F.col("b.doc_id")), "left")
    columns = [kept_text(F.coalesce(F.col(f"d.`{c}`"), F.lit("")), F.col("b.kept")).alias(c) if c == text
               else F.col(f"d.`{c}`") for c in docs.columns if c != "n_dropped"]
    return marked.select(*columns, F.coalesce("b.n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
