"""Quality of documents by co-training.

Two classifiers look at a document from two sides: one at the words of its
text, one at what is known about the page (source, language, length, lines
and the mix of characters).  Both start from the same labelled documents.
In every round each labels the documents it is most certain of, and the
other one learns from them (Blum and Mitchell, 1998).  At the end both are
calibrated on labelled documents that neither was trained on, and their
log-odds are added.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.llm.rows import free_names
from plansight.session import Scratch

#: Labelled documents used for training and calibration, at most.
LABELLED_ROWS = 20_000
#: Documents of either class that each classifier labels in a round.
NEW_LABELS = 500
ROUNDS = 2
#: Tasks that a model is fitted in: each sends an array of all features to the driver.
FIT_TASKS = 4
#: A classifier labels only documents it is at least this certain of.
CERTAIN = 0.95
#: Enough text features that the words of a long clean text seldom share one with a telling word.
TEXT_FEATURES, PAGE_FEATURES = 1 << 18, 1 << 10


def _views(docs: DataFrame, doc_id: str, text: str, metadata: tuple[str, ...]) -> DataFrame:
    """(doc, doc_id, words, page): the row, the hashed words of its text, and
    hashed features of the page.  Nulls count as values of their own."""
    body = F.coalesce(F.col(text), F.lit(""))
    length = F.length(body)
    share = lambda pattern: F.length(F.regexp_replace(body, pattern, "")) / F.greatest(length, F.lit(1))
    shapes = {"characters": F.log1p(length), "lines": F.log1p(F.length(body) - F.length(F.translate(body, "\n", ""))),
              "letters": share(r"[^\p{L}]+"), "capitals": share(r"[^\p{Lu}]+")}
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), F.split(body, r"\s+").alias("tokens"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"page_{c}") for c in metadata],
        # Steps, so that a linear model can tell both ends of a range.
        *[F.floor(v * (20 if name in ("letters", "capitals") else 2)).cast("string").alias(name) for name, v in shapes.items()])
    hashed = HashingTF(numFeatures=TEXT_FEATURES, inputCol="tokens", outputCol="words", binary=True).transform(rows)
    names = [*(f"page_{c}" for c in metadata), *shapes]
    return FeatureHasher(inputCols=names, outputCol="page", numFeatures=PAGE_FEATURES).transform(hashed).select("doc", "doc_id", "words", "page")


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="good", maxIter=25, regParam=1e-3, standardization=False,
                              rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_p", predictionCol=f"{view}_out").fit(rows.coalesce(FIT_TASKS))


def _log_odds(view: str) -> Column:
    return vector_to_array(f"{view}_raw")[1]


def _score(views: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    return PipelineModel(list(models.values())).transform(views).select(
        "*", *[_log_odds(view).alias(f"{view}_odds") for view in models])


def _calibrate(held: DataFrame, view: str) -> tuple[float, float]:
    """Slope and intercept that turn a view's log-odds into true ones."""
    rows = VectorAssembler(inputCols=[f"{view}_odds"], outputCol="x").transform(held.select(f"{view}_odds", "good"))
    model = LogisticRegression(featuresCol="x", labelCol="good", maxIter=50, regParam=1e-4).fit(rows)
    return float(model.coefficients[0]), float(model.intercept)


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   metadata: tuple[str, ...] = ("source", "lang"), labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` columns and ``text_score``, ``page_score`` and ``score``: the
    probability that a document is good by its text, its page, and both.

    ``labels`` is (doc_id, good) with good 0 or 1; nulls are left out, and a
    document with both labels counts as bad.  At most ``labelled_rows``
    labelled documents, chosen by a hash of the id, are trained on; every
    document is scored.  Unless both labels are there, nothing can be learned
    and all scores are the share of good labels, or 1 without any.  Columns
    with the names of the scores are replaced."""
    spark = docs.sparkSession
    names = ("text_score", "page_score", "score")
    docs = docs.drop(*names)
    order = F.xxhash64(F.lit(7), "doc_id")
    known = labels.select(F.col("doc_id"), F.col("good").cast("double").alias("good")).dropna().groupBy("doc_id").agg(
        F.min("good").alias("good"))
    with Scratch(spark, "quality") as scratch:
        known = scratch.table(known)
        chosen = scratch.table(known.orderBy(order).limit(labelled_rows))
        labelled = scratch.table(_views(docs.join(F.broadcast(chosen.select(F.col("doc_id").alias(doc_id))), doc_id, "left_semi"),
                                        doc_id, text, metadata).drop("doc").join(chosen, "doc_id"))
        held = order % 5 == 0
        for part in (labelled.where(held), labelled.where(~held)):
            if part.select("good").distinct().count() < 2:
                share = labelled.agg(F.avg("good")).first()[0]
                return docs.select("*", *[F.lit(1.0 if share is None else share).alias(n) for n in names])
        train = labelled.where(~held)
        seen = {"words": train, "page": train}
        models = {view: _fit(rows, view) for view, rows in seen.items()}
        pool = docs.join(known.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti").where(F.col(doc_id).isNotNull())
        for _ in range(ROUNDS):
            scored = scratch.table(_score(_views(pool, doc_id, text, metadata), models).select(
                "doc_id", "words_odds", "page_odds", F.xxhash64(F.col(f"doc.`{text}`")).alias("copy")))
            # Of equal texts one is enough to learn from.
            scored = scratch.table(scored.groupBy("copy").agg(F.min(F.struct("doc_id", "words_odds", "page_odds")).alias("one")).select("one.*"))
            for view, other in (("words", "page"), ("page", "words")):
                odds, limit = F.col(f"{view}_odds"), F.lit(CERTAIN / (1 - CERTAIN))
                sure = [scored.where(side * odds >= F.log(limit)).orderBy(side * -odds, "doc_id").limit(NEW_LABELS)
                        .select("doc_id", F.lit(good).alias("good")) for side, good in ((1, 1.0), (-1, 0.0))]
                sure = scratch.table(sure[0].union(sure[1]).dropDuplicates(["doc_id"]))
                new = scratch.table(_views(docs.join(F.broadcast(sure.select(F.col("doc_id").alias(doc_id))), doc_id, "left_semi"),
                                           doc_id, text, metadata).drop("doc").join(sure, "doc_id"))
                seen[other] = seen[other].unionByName(new)
                # What is labelled leaves the pool.
                pool = pool.join(F.broadcast(sure.select(F.col("doc_id").alias(doc_id))), doc_id, "left_anti")
            models = {view: _fit(rows, view) for view, rows in seen.items()}
        checked = scratch.table(_score(labelled.where(held), models).select("words_odds", "page_odds", "good"))
        prior = checked.agg(F.avg("good")).first()[0]
        lines = {view: _calibrate(checked, view) for view in models}
    odds = {view: slope * F.col(f"{view}_odds") + start for view, (slope, start) in lines.items()}
    both = odds["words"] + odds["page"] - F.lit(math.log(prior / (1 - prior)))
    chance = lambda x: 1 / (1 + F.exp(-x))
    return _score(_views(docs, doc_id, text, metadata), models).select(
        "doc.*", chance(odds["words"]).alias("text_score"), chance(odds["page"]).alias("page_score"), chance(both).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
              metadata: tuple[str, ...] = ("source", "lang"), least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that are more likely bad than good."""
    (row,) = free_names(docs, "row")
    whole = docs.select(F.struct("*").alias(row), *dict.fromkeys((doc_id, text, *metadata)))
    return quality_scores(whole, labels, doc_id, text, metadata).where(F.col("score") >= least).select(f"{row}.*")
