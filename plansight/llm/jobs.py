"""The corpus operators over a folder of tables.

Each function reads ``documents`` (and ``labels``, ``benchmark`` or
``embeddings``) of the folder, works on the whole table and returns one
row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plansight.llm import (
    context_tree, decontamination, hamming_search, language, lattice_neighbours, mixing, near_duplicates, phrases, quality,
    repeated_lines, sharding, surrogates, whitening,
)
from plansight.llm.rows import read
from plansight.llm.vectors import is_finite
from plansight.session import materialize

EMBEDDING_BITS = 64
#: Whole steps of a vector entry for whitening, and the largest entry in steps.
WHITENING_STEPS, WHITENING_LIMIT = 1024, 1 << 50


def held_out(parts: int) -> Column:
    """True for one document in ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, good): documents fit for training, of good quality and not toxic."""
    return read(spark, root, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, class_id): documents of one class are near-duplicates."""
    return near_duplicates.near_duplicate_classes(read(spark, root, "documents"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, text, n_replaced): texts with surrogates for personal data."""
    key = spark.conf.get("spark.plansight.surrogateKey", "plansight")
    return surrogates.replace_personal_data(read(spark, root, "documents").select("doc_id", "text"), key)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, text_score, page_score, score, keep)."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return quality.quality_scores(docs, good_labels(spark, root)).select(
        "doc_id", "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the ten nearest of all vectors
    to each one whose id is divisible by 20, by the signs of their components."""
    codes = materialize(hamming_search.sign_codes(
        read(spark, root, "embeddings"), "vec_id", "embedding", EMBEDDING_BITS), "sign_codes")
    return hamming_search.nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every text under a model of nine tenths of them."""
    scores = context_tree.score_texts(read(spark, root, "documents"), ~held_out(10))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 16 shuffled shards of equal row counts."""
    body = F.coalesce("text", F.lit(""))
    return sharding.shard(read(spark, root, "documents"), 16).select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, similarity): documents that hold a benchmark passage."""
    return decontamination.benchmark_matches(
        read(spark, root, "documents"), read(spark, root, "benchmark")).select("doc_id", "item_id", "similarity")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256): a digest of what is left of
    each text without the lines that many documents repeat."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    body = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("n_lines", (F.length(body) - F.length(F.translate(body, "\n", "")) + 1).cast("long"))
    return repeated_lines.drop_repeated_lines(counted, repeated_lines.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words of each document, of
    its source, wanted from the source, and taken from the document."""
    rows = materialize(mixing.sampled_rows(read(spark, root, "documents")), "sampled_rows")
    return mixing.times_taken(rows, mixing.sampling_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, spans): the main language of every
    text, its share of the words, and the passages in each language."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(~held_out(5)))
    return language.label_spans(docs.drop("lang"), model).select(
        "doc_id", held_out(5).alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"), "spans")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the 2,000 phrases of each
    language whose words attract each other most."""
    return phrases.collocations(read(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error):
    eight uncorrelated components of every finite vector, in steps of 1/1024.

    Entries beyond 2^40 in size count as 2^40."""
    rows = read(spark, root, "embeddings").where(is_finite("embedding"))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * WHITENING_STEPS, F.lit(float(WHITENING_LIMIT))),
                                        F.lit(-float(WHITENING_LIMIT)))) + 100_000
    return whitening.whiten(rows.select("vec_id", F.transform("embedding", step).alias("steps")), "vec_id", "steps")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors of one label whose cosine
    is at least 0.98 are linked; one of each linked group is kept."""
    return lattice_neighbours.near_duplicate_vectors(read(spark, root, "embeddings"), "vec_id", "embedding", "label")
