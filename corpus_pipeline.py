"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it kept.  ``run`` writes every stage
as Parquet under the shared work folder and reads it again, so a lost
executor costs part of one stage.  The last stage adds the columns
``shard`` and ``slot``; all others return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plansight.llm.decontamination import drop_contaminated
from plansight.llm.jobs import good_labels
from plansight.llm.mixing import mix_sources
from plansight.llm.near_duplicates import drop_near_duplicates
from plansight.llm.quality import keep_good
from plansight.llm.rows import read
from plansight.llm.sharding import shard
from plansight.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad or toxic."""
    return keep_good(docs, good_labels(spark, sf_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source as often as its target asks for."""
    return mix_sources(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in 16 shuffled shards."""
    return shard(docs, 16)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
