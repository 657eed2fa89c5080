"""Mixing the sources of a corpus to target weights.

A source whose target is k times its size or more is taken whole k times;
what is left of the target is filled with part of its documents.  That part
is drawn by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): every document gets an exponential key divided by its
quality weight, and the smallest keys are taken until their words fill the
budget.  Keys depend only on the document, so reruns agree.

The prefix sums are built in two steps.  Keys are counted in blocks, which
shows in which block a source's budget ends; only that block is sorted.  So
a source with most of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plansight.llm.rows import free_names, small, word_count
from plansight.session import materialize

#: A source is taken at most this many times.
MOST_EPOCHS = 3
KEY_BLOCKS = 1 << 14


def quality_weight(text: Column) -> Column:
    """Share of letters among the characters that are not blank, 0.05 at least."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    ink = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    return F.coalesce(F.greatest(letters / F.when(ink > 0, ink), F.lit(0.05)), F.lit(0.05))


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int = 0) -> Column:
    """Between 0 and 1, and in the order of -ln(u) / weight for a uniform u
    drawn from the id and the text."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 1) / F.lit(float(1 << 53))
    return 1 - F.pow(uniform, 1 / weight)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, get the weights in turn and
    share the total size by them.  No target exceeds ``MOST_EPOCHS`` times
    the source's size; what is above goes to the others by weight.  There is
    one row per source, so the windows over all of them stay small.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    rows = rows.withColumn("most", MOST_EPOCHS * F.col("source_size").cast("double"))
    # Sources are filled up in the order of their room per weight.  What is
    # left for each unit of weight grows while the full ones are set aside, and
    # shrinks once sources with room are; its peak is the share.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rows = rows.withColumn("share", (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(full), F.lit(0.0)))
                           / F.sum("weight").over(rest))
    rows = rows.withColumn("share", F.max("share").over(whole))
    return rows.select("source", "source_size", F.coalesce(
        F.least("most", F.col("share") * F.col("weight")), F.lit(0.0)).alias("target"))


def sampling_plan(rows: DataFrame) -> DataFrame:
    """(source, source_size, target, epochs, last_key, fill_key) from a written
    table of (source, size, key): how often each source is taken whole, the
    last key that is taken once more, and one single key after it that is."""
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = materialize(source_targets(sizes).withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "source_targets")
    block = F.floor(F.col("key") * KEY_BLOCKS)
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    before = lambda *order: Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("source", block.alias("block")).agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(before("block")), F.lit(0))))
    ends = materialize(blocks.alias("b").join(small(targets).alias("t"), same("b", "t"))
                       .where("before <= budget AND budget < before + size")
                       .select("b.source", "block", F.col("budget") - F.col("before")), "budget_blocks").toDF(
        "source", "block", "left")
    inside = (rows.withColumn("block", block).alias("r")
              .join(small(ends).alias("e"), same("r", "e") & (F.col("r.block") == F.col("e.block")))
              .select("r.source", "r.block", "key", "size", "left")
              .withColumn("before", F.coalesce(F.sum("size").over(before("key", "size")), F.lit(0))))
    last = inside.groupBy("source").agg(F.coalesce(
        F.max(F.when(F.col("before") + F.col("size") <= F.col("left"), F.col("key"))),
        F.min("block") / KEY_BLOCKS - 1e-12).alias("last_key"))
    cuts = materialize(targets.alias("t").join(last.alias("l"), same("t", "l"), "left").select(
        "t.source", "source_size", "target", "epochs", "budget", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")), "source_cuts")
    # What the next document would overshoot is filled by the one that fits best.
    placed = rows.alias("r").join(small(cuts).alias("c"), same("r", "c")).select("c.source", "budget", "size", "key", "last_key")
    rest = materialize(placed.groupBy("source").agg((F.first("budget") - F.sum(F.when(
        F.col("key") <= F.col("last_key"), F.col("size")).otherwise(0))).alias("rest")), "source_rests")
    fill = (placed.where("key > last_key").alias("p").join(small(rest).alias("q"), same("p", "q"))
            .select("p.source", "key", F.abs(F.col("rest") - F.col("size")).alias("off"), "rest")
            .where("off < abs(rest)").groupBy("source").agg(F.min(F.struct("off", "key")).getField("key").alias("fill_key")))
    return materialize(cuts.alias("c").join(fill.alias("f"), same("c", "f"), "left").select(
        "c.source", "source_size", "target", "epochs", "last_key", F.coalesce("fill_key", F.lit(-1.0)).alias("fill_key")),
        "sampling_plan")


def _times(epochs: str, key: str, last_key: str, fill_key: str) -> Column:
    once_more = (F.col(key) <= F.col(last_key)) | (F.col(key) == F.col(fill_key))
    return F.col(epochs) + once_more.cast("long")


def sampled_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                 seed: int = 0) -> DataFrame:
    """(doc_id, source, size, key) of every document.  ``size`` counts words;
    a null text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(body).alias("size"),
                       sampling_key(F.col(doc_id), body, quality_weight(body), seed).alias("key"))


def times_taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with source_size, target, and ``times``, how often the mix
    takes the document.  Rows that repeat both id and text are taken alike."""
    return rows.alias("r").join(small(plan).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).select(
        "r.*", "source_size", "target", _times("epochs", "key", "last_key", "fill_key").alias("times"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``.  Documents without words are in no mix."""
    plan = sampling_plan(materialize(sampled_rows(docs, doc_id, text, source, seed).drop("doc_id"), "sampled_rows"))
    key, copy, *names = free_names(docs, "key", "copy", "source", "epochs", "last_key", "fill_key")
    plan = plan.select("source", "epochs", "last_key", "fill_key").toDF(*names)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).withColumn(
        key, sampling_key(F.col(doc_id), body, quality_weight(body), seed))
    joined = keyed.join(small(plan), F.col(f"`{source}`").eqNullSafe(F.col(names[0])))
    times = _times(names[1], key, *names[2:]).cast("int")
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), times))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
