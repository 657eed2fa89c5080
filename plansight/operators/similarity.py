"""Near-duplicate texts by MinHash banding, verified exactly.

Texts become sets of 5-word shingles.  Each text gets ``bands * rows``
MinHash values, all computed with built-in expressions (one seeded
xxhash64 per hash function and shingle, grouped minimum per text).  Texts sharing
every value of some band within the same group become candidate pairs
through an equi-join on (group, band key); each candidate's exact
Jaccard similarity is then computed from the shingle sets.  With 10
bands of 3 rows a pair of similarity 0.8 is a candidate with probability
above 0.999, while unrelated texts rarely meet, so no group is ever
expanded into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.functions import text as tx
from plansight.session import materialize

SHINGLE_WORDS = 5


def words(text_col) -> F.Column:
    """Lower-cased, whitespace-separated words."""
    return F.filter(F.split(F.lower(tx.ustrip(text_col)), tx.WS + "+"), lambda w: w != F.lit(""))


def shingles(words_col: str, k: int = SHINGLE_WORDS) -> F.Column:
    """Distinct runs of ``k`` consecutive words of the array column
    ``words_col`` (a column reference, so the words are computed once)."""
    w = F.col(words_col)
    n = F.size(w)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.slice(w, i, k)),
    )
    return F.when(n >= k, F.array_distinct(runs))


def minhash_signatures(sh: DataFrame, keys: list, shingle_col: str, n_hashes: int) -> DataFrame:
    """``n_hashes`` MinHash values per row of ``sh``: one row per shingle,
    one seeded xxhash64 per hash function in a flat generated projection,
    then grouped minima (combined map-side)."""
    ex = sh.select(*keys, F.explode(shingle_col).alias("_s"))
    return ex.groupBy(*keys).agg(*[F.min(F.xxhash64("_s", F.lit(j))).alias(f"_h{j}") for j in range(n_hashes)])


def band_keys(bands: int, rows: int) -> F.Column:
    """Array of ``bands`` band keys, each hashing ``rows`` MinHash values."""
    return F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows + r}") for r in range(rows)]) for b in range(bands)
    ])


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(
    texts: DataFrame, group: str, id_col: str, text_col: str, threshold: float = 0.8,
    bands: int = 10, rows: int = 3,
) -> DataFrame:
    """Pairs (group, id_a, id_b, similarity), id_a < id_b, of different texts
    in the same group whose shingle Jaccard similarity is at least
    ``threshold``.  ``texts`` holds one row per (group, text)."""
    # Words are kept, not shingles, which repeat every word five times.
    known = materialize(
        texts.select(group, F.col(id_col).alias("_id"), words(F.col(text_col)).alias("_w"))
        .where(F.size("_w") >= SHINGLE_WORDS),
        "near_duplicate_words",
    )
    sh = known.select(group, "_id", shingles("_w").alias("_sh"))
    sig = minhash_signatures(sh, [group, "_id"], "_sh", bands * rows)
    keyed = sig.select(group, "_id", F.explode(band_keys(bands, rows)).alias("_band"))
    a = keyed.select(group, F.col("_id").alias("id_a"), F.col("_band"))
    b = keyed.select(F.col(group).alias("_g"), F.col("_id").alias("id_b"), F.col("_band").alias("_band_b"))
    # Written first, so that Spark knows their size: few candidates are sent to the
    # texts, and the texts are not shuffled.
    cand = materialize(
        a.join(b, (a[group] == b["_g"]) & (a["_band"] == b["_band_b"]) & (a["id_a"] < b["id_b"]))
        .select(group, "id_a", "id_b")
        .distinct(),
        "near_duplicate_candidates",
    )
    sa = known.select(F.col(group).alias("_ga"), F.col("_id").alias("_ia"), F.col("_w").alias("_wa"))
    sb = known.select(F.col(group).alias("_gb"), F.col("_id").alias("_ib"), F.col("_w").alias("_wb"))
    scored = (
        cand.join(sa, (cand[group] == sa["_ga"]) & (cand["id_a"] == sa["_ia"]))
        .join(sb, (cand[group] == sb["_gb"]) & (cand["id_b"] == sb["_ib"]))
        .select(group, "id_a", "id_b", jaccard(shingles("_wa"), shingles("_wb")).alias("similarity"))
    )
    return scored.where(F.col("similarity") >= threshold)
