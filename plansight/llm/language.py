"""Languages of texts, also of texts that mix several.

The script of a word (Latin, Greek, Cyrillic, ...) narrows the languages it
can belong to.  Among these, letter trigrams learned from labelled texts
give each word a log-likelihood per language.  The Viterbi algorithm then
labels all words of a text at once; a penalty for changing the language
between two words keeps single odd words from breaking up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.llm.text_arrays import BLANK, LOWER, blocks, text_bytes
from plansight.session import ship_package

FEATURE_BITS = 16
#: Cost of one change of language, in nats.
SWITCH_PENALTY = 15.0
#: A language is a candidate for a script that this share of its words has.
SCRIPT_SHARE = 0.01

#: First code point of each range, and the script of the letters from there.
SCRIPT_RANGES = [
    (0x0000, "none"), (0x0041, "latin"), (0x005B, "none"), (0x0061, "latin"), (0x007B, "none"), (0x00C0, "latin"),
    (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "none"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "none"), (0xF900, "han"), (0xFB00, "other"),
    (0xFE00, "none"), (0x20000, "han"), (0x30000, "none"),
]
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES} - {"none"})
_FIRST = np.array([first for first, _ in SCRIPT_RANGES])
_SCRIPT = np.array([0 if script == "none" else SCRIPTS.index(script) + 1 for _, script in SCRIPT_RANGES], np.int8)


def _scripts(data: np.ndarray) -> np.ndarray:
    """Script number at the first byte of each letter, 0 elsewhere."""
    out = np.zeros(len(data), np.int8)
    ascii_letter = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    out[ascii_letter] = SCRIPTS.index("latin") + 1
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        b0, b1, b2, b3 = (padded[lead + i] for i in range(4))
        two, three = (b0 & 0x1F) << 6 | b1 & 0x3F, (b0 & 0xF) << 12 | (b1 & 0x3F) << 6 | b2 & 0x3F
        four = (b0 & 7) << 18 | (b1 & 0x3F) << 12 | (b2 & 0x3F) << 6 | b3 & 0x3F
        code = np.where(b0 < 0xE0, two, np.where(b0 < 0xF0, three, four))
        out[lead] = _SCRIPT[np.searchsorted(_FIRST, code, side="right") - 1]
    return out


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a block of texts: the hashed trigram at each byte of a word, the
    start of each word among these, the script of each word, and each text's
    offset among the words.  Bytes beside a word count as blanks."""
    ink = ~BLANK[data]
    low = np.where(ink, LOWER[data], 32).astype(np.uint32)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets[:-1]] = True
    before = np.concatenate([[32], low[:-1]]).astype(np.uint32)
    before[cut[:-1]] = 32
    after = np.concatenate([low[1:], [32]]).astype(np.uint32)
    after[cut[1:]] = 32
    gram = ((before << 16 | low << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    first = ink & (before == 32)
    at = np.flatnonzero(ink)
    starts = np.flatnonzero(first[at])
    kinds = _scripts(data)[at]
    scripts = np.maximum.reduceat(kinds, starts) if len(starts) else np.zeros(0, np.int8)
    return gram[at], starts, scripts, np.searchsorted(at[starts], offsets)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Best language number for each word of every text.

    ``scores`` is words by languages.  All texts advance together, one word
    at a time; the shorter ones drop out first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) and lengths[0] else []
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    value = np.zeros((len(lengths), scores.shape[1]))
    for t, n in enumerate(active):
        now, at = value[:n], starts[:n] + t
        if t:
            best = now.argmax(axis=1)
            top = now[np.arange(n), best][:, None] - penalty
            switched[at] = top > now
            source[at] = best
            now = np.maximum(now, top)
        value[:n] = now + scores[at]
    labels = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, now = starts[:n] + t, state[:n]
        labels[at] = now
        if t:
            state[:n] = np.where(switched[at, now], source[at], now)
    return labels


class LanguageModel:
    """Trigram log-probabilities per language and the languages of each script."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        totals = grams.sum(axis=1, keepdims=True)
        self.scores = np.log((grams + 0.5) / (totals + 0.5 * grams.shape[1])).T.astype(np.float32)
        shares = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        allowed = (shares >= SCRIPT_SHARE).T
        allowed[~allowed.any(axis=1)] = True  # nothing is known about this script
        allowed[0] = True  # words without a letter
        self.barred = np.where(allowed, 0, -1e4).astype(np.float32)

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams, starts, scripts, at = word_features(data, offsets)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), scripts, at
        scores = np.add.reduceat(self.scores[grams], starts, axis=0) + self.barred[scripts]
        scores[scripts == 0] = 0
        return scores, scripts, at


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Count trigrams and scripts of all rows with a text and a language.

    What reaches the driver is at most ``2 ** FEATURE_BITS`` counts for each
    language.  None if no row has both."""
    ship_package(docs.sparkSession)
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            data, offsets = text_bytes(batch.column(0))
            for lo, hi in blocks(offsets):
                grams, starts, scripts, at = word_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                ends = np.append(starts, len(grams))
                for i in range(hi - lo):
                    counts = found.setdefault(names[lo + i], np.zeros(size + len(SCRIPTS) + 1, np.int64))
                    own = slice(at[i], at[i + 1])
                    counts[:size] += np.bincount(grams[ends[at[i]]:ends[at[i + 1]]], minlength=size)
                    counts[size:] += np.bincount(scripts[own], minlength=len(SCRIPTS) + 1)
        for name, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "feature", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (rows.mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    table = np.zeros((len(languages), size + len(SCRIPTS) + 1))
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["feature"]] = counts["n"]
    return LanguageModel(languages, table[:, :size], table[:, size + 1:] @ np.eye(len(SCRIPTS), len(SCRIPTS) + 1, 1))


def label_spans(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text",
                penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, language, share, spans), one row for each input row.

    ``spans`` lists passages as (language, first word, words) in reading
    order; words are counted from 0 and split at blanks.  ``language`` has the
    most words with letters, ``share`` is its share of them.  A text that is
    null or has no letter is ``und`` with share 0 and no spans."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("language", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            languages, shares, spans = [], [], []
            data, offsets = text_bytes(batch.column(1))
            parts, base, first = [], 0, [np.zeros(1, np.int64)]
            for lo, hi in blocks(offsets):
                scores, scripts, at = model.word_scores(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                parts.append((scores, scripts))
                first.append(at[1:] + base)
                base += len(scripts)
            at = np.concatenate(first)
            scores = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, len(model.languages)))
            letters = np.concatenate([p[1] for p in parts]) > 0 if parts else np.zeros(0, bool)
            labels = viterbi(scores, at, penalty)
            for i, has_letter in enumerate(batch.column(2).to_pylist()):
                own = labels[at[i]:at[i + 1]]
                if not has_letter:
                    languages.append("und"), shares.append(0.0), spans.append([])
                    continue
                counts = np.bincount(own[letters[at[i]:at[i + 1]]], minlength=len(model.languages))
                languages.append(model.languages[counts.argmax()])
                shares.append(float(counts.max() / max(counts.sum(), 1)))
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(own)]])
                spans.append([(model.languages[own[a]], int(a), int(b - a)) for a, b in zip(cuts[:-1], cuts[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(span))], ["doc_id", "language", "share", "spans"])

    kind = "array<struct<language: string, first_word: int, words: int>>"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("language"), F.lit(0.0).alias("share"),
                           F.array().cast(kind).alias("spans"))
    schema = rows.select("doc_id").schema.add("language", "string").add("share", "double")
    empty = spark.createDataFrame([], f"spans {kind}").schema["spans"]
    return rows.mapInArrow(label, schema.add(empty))
