"""Learned predictions with Spark MLlib pipelines: the stance of comments
that carry none, and the likely decision on pending applications.

Both train distributed logistic regressions on word counts.  The training
set stays on the executors; the driver holds one weight for each word number.
Inputs are written once first: training passes over them many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VarianceThresholdSelector, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight.functions import text as tx
from plansight.plans import applications as apps
from plansight.plans import comments as pc
from plansight.session import materialize

# Stances a portal shows for a comment.
STANCES = ("Objects", "Supports", "Neutral")
# Decision texts counted as approval and as refusal; others (withdrawn,
# split decisions) are not used for training.
APPROVED = ("Approved", "Approve with Conditions", "Granted", "Prior Approval Not Required")
REFUSED = ("Refused",)

# Numbers that the words of comments and proposals are hashed to, so that rare
# words count as well.  Numbers that no training text has would get no weight;
# they are left out, because every optimizer step ships all weights.
TEXT_FEATURES = 1 << 18
# Category value standing for a missing one.
UNKNOWN = "(unknown)"


def stance_pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="comment_text", outputCol="_tokens", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=TEXT_FEATURES),
        VarianceThresholdSelector(featuresCol="_words", outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01),
    ])


def stance_training_set(comments: DataFrame) -> DataFrame:
    label = tx.ustrip("stance")
    return comments.withColumn("label_text", label).where(F.col("label_text").isin(*STANCES))


def fit_stance(comments: DataFrame) -> PipelineModel:
    return stance_pipeline().fit(stance_training_set(comments))


def predict_stance(model: PipelineModel, comments: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(comments)
    return scored.withColumns({
        "predicted_stance": F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1),
        "confidence": F.array_max(vector_to_array("probability")),
    })


def stance_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted stance of accepted comments without one ('None' or blank)."""
    comments = materialize(pc.accepted_comments(spark, root), "stance_inputs")
    model = fit_stance(comments)
    unlabeled = comments.where(tx.is_blank("stance") | (F.col("stance") == "None"))
    return predict_stance(model, unlabeled).select(
        "council", "comment_id", "app_id", "predicted_stance", "confidence"
    )


def decision_features() -> list:
    return [
        StringIndexer(inputCol="app_type_f", outputCol="_type_i", handleInvalid="keep"),
        StringIndexer(inputCol="council", outputCol="_council_i", handleInvalid="keep"),
        StringIndexer(inputCol="district", outputCol="_district_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_i", "_council_i", "_district_i"],
                      outputCols=["_type_v", "_council_v", "_district_v"], handleInvalid="keep"),
        RegexTokenizer(inputCol="description_f", outputCol="_tokens", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=TEXT_FEATURES),
        VarianceThresholdSelector(featuresCol="_words", outputCol="_tf"),
        VectorAssembler(inputCols=["_type_v", "_council_v", "_district_v", "_tf"], outputCol="features"),
    ]


def decision_frame(records: DataFrame) -> DataFrame:
    """Model inputs from enriched records: label 1 approved, 0 refused,
    NULL otherwise; missing texts become ''."""
    label = F.when(F.col("decision").isin(*APPROVED), 1.0).when(F.col("decision").isin(*REFUSED), 0.0)
    district = F.regexp_extract(F.coalesce("postcode", F.lit("")), r"(?s)^(.*) [^ ]*$", 1)
    return records.withColumns({
        "label": label,
        "app_type_f": F.coalesce(F.nullif("app_type", F.lit("")), F.lit(UNKNOWN)),
        "description_f": F.coalesce("description", F.lit("")),
        "district": F.coalesce(F.nullif(district, F.lit("")), F.lit(UNKNOWN)),
    })


def fit_decision(frame: DataFrame) -> PipelineModel:
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    return Pipeline(stages=decision_features() + [lr]).fit(frame.where(F.col("label").isNotNull()))


def decision_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Probability of approval for pending applications (a record with a
    reference but no decision yet), from type, proposal, council and
    postcode district."""
    e = apps.enriched(spark, root).dropDuplicates(["url"])
    frame = materialize(decision_frame(e), "decision_inputs")
    model = fit_decision(frame)
    pending = frame.where(F.col("reference").isNotNull() & F.col("decision").isNull())
    scored = model.transform(pending)
    p = vector_to_array("probability")[1]
    return scored.select(
        "council", "url", "reference", p.alias("p_approve"),
        F.when(p >= 0.5, F.lit("Approved")).otherwise(F.lit("Refused")).alias("predicted_decision"),
    )
