"""The model pipelines learn a signal planted in small made-up data and
are judged on held-out rows."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from plansight.plans import models as M

FILLER = "the a of and to in plan site road house garden".split()
CUES = {"Objects": "harm overbearing loss", "Supports": "welcome benefit improve", "Neutral": "note query observe"}


def made_up_comments(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        stance = rng.choice(list(CUES))
        words = rng.choices(FILLER, k=12) + rng.sample(CUES[stance].split(), 2)
        rng.shuffle(words)
        rows.append(("c", f"A{i}_1", f"A{i}", "1 Mill Ln", stance, "None", " ".join(words)))
    return spark.createDataFrame(rows, "council STRING, comment_id STRING, app_id STRING, address STRING, "
                                       "stance STRING, date STRING, comment_text STRING")


def test_stance_model_held_out_accuracy(spark):
    df = made_up_comments(spark)
    train = df.where(F.abs(F.xxhash64("comment_id")) % 5 != 0)
    test = M.stance_training_set(df.where(F.abs(F.xxhash64("comment_id")) % 5 == 0))
    scored = M.predict_stance(M.fit_stance(train), test)
    acc = scored.select(F.avg((F.col("predicted_stance") == F.col("label_text")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_decision_model_held_out_auc(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        kind = rng.choice(["Householder", "Listed Building", "Advertisement"])
        approved = rng.random() < {"Householder": 0.9, "Listed Building": 0.2, "Advertisement": 0.5}[kind]
        rows.append((f"u{i}", "c", kind, "rear extension" if approved else "demolition of wall",
                     "Approved" if approved else "Refused", "E1 1AA"))
    df = spark.createDataFrame(rows, "url STRING, council STRING, app_type STRING, description STRING, "
                                     "decision STRING, postcode STRING")
    frame = M.decision_frame(df)
    train = frame.where(F.abs(F.xxhash64("url")) % 5 != 0)
    test = frame.where(F.abs(F.xxhash64("url")) % 5 == 0)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(M.fit_decision(train).transform(test))
    assert auc >= 0.9
