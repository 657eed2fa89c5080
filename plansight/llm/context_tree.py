"""Language-model scores by context-tree weighting.

A byte is coded as eight binary decisions.  Each decision has a tree of
contexts: the bytes before it, from none to ``DEPTH`` of them.  Every node
estimates the next bit from its own counts (Krichevsky-Trofimov), and the
tree mixes the estimates of all depths by how well each would have coded
the training texts (Willems, Shtarkov and Tjalkens, 1995).

Texts are dealt into chunks.  Each chunk lists the distinct byte sequences and
words that it holds, with their counts in the training texts, and sends them
to the part of the tree that their two nearest bytes of context belong to.
A part adds up the counts of all chunks, builds its subtrees and sends every
chunk the probabilities that it asked for, in the same order.  Only the top of the tree, at most
65,280 nodes, is put together from all parts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.llm.text_arrays import LOWER, blocks, release_memory, text_bytes, words
from plansight.session import Scratch, materialize, ship_package

#: Bytes of context.  A sequence of one byte more fills 56 of 63 bits.
DEPTH = 6
#: Bytes of context of the nodes that one small table holds for all tasks.
TOP = 1
#: Never part of UTF-8; stands before the first byte of a text and ends it.
EDGE = 0xFF
#: Bytes of the texts that one task counts or scores at once.
CHUNK_BYTES = 8 << 20
#: Bytes for which NumPy holds arrays of 64-bit values at once.
PIECE = 1 << 20


def sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte and each end of the texts the sequence of DEPTH bytes
    before it and itself, and the number of its text, a million or so at once.

    The byte just before the last one is the highest, so that all sequences
    with the same nearest context lie together when sorted."""
    lengths, n = np.diff(offsets), len(offsets) - 1
    size = len(data) + n * DEPTH + 1
    padded = np.full(size + 8, EDGE, np.uint8)
    ends = offsets[1:] + np.arange(1, n + 1) * DEPTH
    for first, last, end in zip(offsets, offsets[1:], ends):
        padded[end - (last - first):end] = LOWER[data[first:last]]
    # Eight bytes from each place on, the first one lowest: read so, the context is in order already.
    windows = np.ndarray(size, "<u8", padded, strides=(1,))
    for low in range(DEPTH, size, PIECE):
        high = min(low + PIECE, size)
        keys = windows[low - DEPTH:high - DEPTH] << np.uint64(8 * (8 - DEPTH))
        keys >>= np.uint64(8 * (7 - DEPTH))
        keys |= padded[low:high]
        first, last = np.searchsorted(ends, [low, high - 1])
        near = slice(first, last + 1)
        starts, stops = np.maximum(ends[near] - lengths[near], low), np.minimum(ends[near] + 1, high)
        held = np.maximum(stops - starts, 0)
        # Of the edges between two texts only the first one is an end.
        steps = np.zeros(high - low + 1, np.int8)
        steps[starts[held > 0] - low] = 1
        steps[stops[held > 0] - low] = -1
        own = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
        yield keys.view(np.int64)[own], np.repeat(np.arange(first, first + len(held)), held)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 6, brought back to x."""
    z = x + 6
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)))


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of nodes with these counts, whose children code them with log-probability
    ``below``: the mixed log-probability, the weight of the node's own
    Krichevsky-Trofimov estimate, and what that says for a one.  A node without
    counts says one half and adds nothing."""
    alone = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    alone[zeros + ones == 0] = 0
    one = (ones + 0.5) / (zeros + ones + 1)
    if below is None:
        return alone, np.ones(len(alone)), one
    return np.logaddexp(below, alone) - np.log(2), 1 / (1 + np.exp(np.minimum(below - alone, 700))), one


def _decisions(keys: np.ndarray, counts: np.ndarray, keep_levels: bool) -> Iterator[tuple]:
    """The nodes below the top of the tree, for each of the eight decisions of
    a byte: order of the sequences, their outcomes, the levels from the
    deepest up as (node of each entry one level deeper, weight, estimate), and
    for the highest level its place in the top, counts and log-probability."""
    context, symbol = keys >> 8, keys & 255
    for i in range(8):
        node = (1 << i | symbol >> (8 - i)) << 8 * DEPTH | context
        order = np.argsort(node)
        node, bit = node[order], (symbol[order] >> (7 - i) & 1).astype(bool)
        ones = np.where(bit, counts[order], 0).astype(float)
        zeros, mixed, levels = counts[order] - ones, None, []
        for depth in range(DEPTH, TOP, -1):
            new = np.concatenate([[True], node[1:] != node[:-1]])
            starts = np.flatnonzero(new)
            zeros, ones = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
            mixed, own, one = _weigh(zeros, ones, None if mixed is None else np.add.reduceat(mixed, starts))
            if keep_levels:
                levels.append((np.cumsum(new, dtype=np.int32) - np.int32(1), own, one))
            node = node[starts] >> 8
        yield order, bit, levels, (node & 255) << 8 | node >> 8, zeros, ones, mixed


def top_sums(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What these sequences add to the nodes with one byte of context, named
    256 * context + decision: zeros, ones and the log-probability below."""
    sums = np.zeros((3, 1 << 16))
    for *_, place, zeros, ones, mixed in _decisions(keys, counts, False):
        sums += [np.bincount(place, x, 1 << 16) for x in (zeros, ones, mixed)]
    return sums


def top_answers(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the sums over all sequences: for each node with one byte of
    context, what it and the root say for a one, and the weight left."""
    mixed, own, one = _weigh(*sums)
    over_contexts = lambda x: x.reshape(256, 256).sum(axis=0)
    _, root, first = _weigh(over_contexts(sums[0]), over_contexts(sums[1]), over_contexts(mixed))
    told, left = np.tile(root * first, 256), np.tile(1 - root, 256)
    return told + left * own * one, left * (1 - own)


def log_probabilities(keys: np.ndarray, counts: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after the others.
    ``keys`` are distinct and hold all sequences with the same two nearest
    bytes of context; a count of 0 marks one that is only asked for."""
    total = np.zeros(len(keys))
    for order, bit, levels, place, *_ in _decisions(keys, counts, True):
        told, left = top[0][place], top[1][place]
        for nodes, own, one in reversed(levels):
            told, left = (told + left * own * one)[nodes], (left * (1 - own))[nodes]
        total[order] += np.log10(np.where(bit, told, 1 - told))
    return total


#: Kinds of items that a chunk counts and asks for, and the kind of its number of tokens.
_SEQUENCE, _WORD, _TOTAL = 0, 1, 2
_ASKED = pa.schema([("chunk", pa.int64()), ("kind", pa.int8()), ("part", pa.int32()), ("items", pa.binary()), ("counts", pa.binary())])
_TOLD = pa.schema([("chunk", pa.int64()), ("kind", pa.int8()), ("part", pa.int32()), ("answers", pa.binary())])
_SUMS = pa.schema([("kind", pa.int8()), ("node", pa.int32()), ("zeros", pa.float64()), ("ones", pa.float64()), ("below", pa.float64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.int8(): "byte", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, all first bytes before all second ones.  Bytes that are zero
    in all values are left out; the first byte says which of the eight are there."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    used = planes.any(axis=1)
    used[0] = True
    return np.packbits(used).tobytes() + planes[used].tobytes()


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    used = np.unpackbits(np.frombuffer(packed[:1], np.uint8)).astype(bool)
    held = np.frombuffer(packed, np.uint8, offset=1).reshape(used.sum(), -1)
    planes = np.zeros((held.shape[1], 8), np.uint8)
    planes[:, used] = held.T
    return planes.view(kind).ravel()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """One array of several.  Empties ``parts`` on the way, so that they are not held twice."""
    whole = np.empty(sum(map(len, parts)), np.result_type(*parts))
    end = len(whole)
    while parts:
        part = parts.pop()
        whole[end - len(part):end] = part
        end -= len(part)
    return whole


def _gather(items: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items in order and the sums of their counts.  Empties both lists.
    Without ``counts`` there are no sums."""
    keys = _joined(items)
    if not counts or not len(keys):
        keys.sort()
        new = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        return keys[new], np.zeros(0, np.int64)
    # What is in order already is merged by a stable sort.
    order = np.argsort(keys, kind="stable")
    keys, totals = keys[order], _joined(counts)[order]
    del order
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(totals, starts).astype(np.int64)


def _chunk_items(data: np.ndarray, offsets: np.ndarray, learn: np.ndarray | None, parts: int) -> Iterator[tuple]:
    """For each kind the distinct items of a chunk of texts in order, their counts
    in the texts where ``learn`` is 1, and the part of each.  The two nearest
    bytes of context decide the part of a sequence.  Without ``learn`` nothing is
    counted, which takes a third of the memory."""
    def part(keys: np.ndarray, shift: int) -> np.ndarray:
        found = np.empty(len(keys), np.uint16)
        for low in range(0, len(keys), PIECE):
            near = (keys[low:low + PIECE] >> shift & 0xFFFF).astype(np.uint32)
            found[low:low + PIECE] = (near * 40503 & 0xFFFF) * parts >> 16
        return found

    items, counts = [], []
    for keys, text in sequences(data, offsets):
        # The lowest bit says whether a sequence is one to learn from.
        keys = np.sort(keys << 1 | (0 if learn is None else learn[text]))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] >> 1 != keys[:-1] >> 1]))
        items.append(keys[new] >> 1)
        if learn is not None:
            counts.append(np.add.reduceat(keys & 1, new).astype(np.int32))
    keys, sums = _gather(items, counts)
    yield _SEQUENCE, keys, sums, part(keys, 8 * (DEPTH - TOP))
    items, counts = [np.zeros(0, np.int64)], []
    for lo, hi in blocks(offsets, PIECE):
        hashes, first = words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        if learn is None:
            items.append(hashes.view(np.int64))
            continue
        known, numbers = np.unique(hashes.view(np.int64), return_inverse=True)
        items.append(known)
        counts.append(np.bincount(numbers, np.repeat(learn[lo:hi], np.diff(first)), len(known)))
    keys, sums = _gather(items, counts)
    yield _WORD, keys, sums, part(keys, 0)


def _count_chunk(table: pa.Table, parts: int) -> pa.Table:
    """Items of a chunk of texts, with their count in the training texts: one
    row for each part of the items."""
    data, offsets = text_bytes(table.column("text"))
    learn = table.column("train").to_numpy().astype(np.int64)
    chunk = table.column("chunk")[0].as_py()
    rows, tokens = [], int(learn.sum())
    for kind, keys, counts, part in _chunk_items(data, offsets, learn, parts):
        order = np.argsort(part, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        for p in np.flatnonzero(np.diff(cuts)):
            rows_ = order[cuts[p]:cuts[p + 1]]
            rows.append((chunk, kind, int(p), _pack(np.diff(keys[rows_], prepend=0)), _pack(counts[rows_])))
        if kind == _WORD:
            tokens += int(counts.sum())
    rows.append((chunk, _TOTAL, 0, b"", _pack(np.array([tokens]))))
    return pa.table(list(map(list, zip(*rows))), schema=_ASKED)


def _part(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """Kind of a part, and its distinct items with their counts in all chunks.
    Chunks are merged as soon as they outgrow what is merged already, so many
    chunks with the same items take little room."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for items, own in zip(table.column("items"), table.column("counts")):
        keys.append(np.cumsum(_unpack(items.as_py())))
        counts.append(_unpack(own.as_py()))
        if sum(map(len, keys[1:])) > max(len(keys[0]), PIECE // 4):
            merged = _gather(keys, counts)
            keys, counts = [merged[0]], [merged[1]]
    return table.column("kind")[0].as_py(), *_gather(keys, counts)


def _subtrees(keys: np.ndarray) -> Iterator[slice]:
    """Runs of sorted sequences, cut only where the two nearest bytes of context change."""
    near = keys >> 8 * (DEPTH - TOP)
    starts = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
    low = 0
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        if end - low > PIECE // 4 and start > low:
            yield slice(low, start)
            low = start
    yield slice(low, len(keys))


def _sum_part(table: pa.Table) -> pa.Table:
    """What a part adds to the top of the tree; of words, how many are known."""
    kind, keys, counts = _part(table)
    if kind == _SEQUENCE:
        sums = sum(top_sums(keys[run], counts[run]) for run in _subtrees(keys))
    else:
        sums = np.array([[np.count_nonzero(counts)], [0], [0]], float)
    nodes = np.flatnonzero(sums.any(axis=0))
    return pa.table([np.full(len(nodes), kind, np.int8), nodes.astype(np.int32), *sums[:, nodes]], schema=_SUMS)


def _answer_part(table: pa.Table, top: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """For each chunk, in the order of its items of this part, the log-probability
    of sequences (to 36 binary digits) and the count of words."""
    kind, keys, counts = _part(table)
    if kind == _SEQUENCE:
        for run in _subtrees(keys):
            counts[run] = log_probabilities(keys[run], counts[run], top).view(np.int64) & ~0xFFFF
    answers = [_pack(counts[np.searchsorted(keys, np.cumsum(_unpack(own.as_py())))]) for own in table.column("items")]
    return pa.table([table.column("chunk"), table.column("kind"), table.column("part"), pa.array(answers, pa.binary())], schema=_TOLD)


_SCORES = ("doc_id {}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
           "bits_per_byte double")


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text under a model of the texts where ``train`` holds.

    Returns one row for each input row: doc_id; train; n_tokens (words and one
    end); n_known (those that the training texts have); train_tokens (all
    tokens of the training texts); base_score and score (log10 probability of
    the text under a smoothed count of single tokens, and under the context
    tree); bits_per_byte (code length of the tree for each byte, the end
    counted as one).  A to Z count as lower case.  A null text is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)))
    parts = min(2 * (size // CHUNK_BYTES + 1), 1 << 16)
    with Scratch(spark, "text_scores") as scratch:
        asked = scratch.table(rows.groupBy("chunk").applyInArrow(lambda t: release_memory(_count_chunk(t, parts)), _ddl(_ASKED)))
        totals = sum(int(_unpack(r["counts"])[0]) for r in asked.where(F.col("kind") == _TOTAL).select("counts").toLocalIterator())
        by_part = asked.where(F.col("kind") != _TOTAL).groupBy("kind", "part")
        # At most 256 contexts times 255 decisions, whatever the size of the input.
        top = scratch.table(by_part.applyInArrow(lambda t: release_memory(_sum_part(t)), _ddl(_SUMS)).groupBy("kind", "node").agg(
            F.sum("zeros"), F.sum("ones"), F.sum("below"))).collect()
        sums = np.zeros((3, 1 << 16))
        for kind, node, *values in top:
            if kind == _SEQUENCE:
                sums[:, node] = values
        distinct = int(sum(r[2] for r in top if r[0] == _WORD)) + (totals > 0)
        answers = top_answers(sums)
        # As a table, so that the items and their shuffle are gone before the texts are dealt out again.
        told = scratch.table(by_part.applyInArrow(lambda t: release_memory(_answer_part(t, answers)), _ddl(_TOLD)))
        scratch.drop(asked)
        ends = rows.where("train").count()
        weight = 0.1 * (distinct + 1) + totals
        unknown, end = float(np.log10(0.1 / weight)), float(np.log10((ends + 0.1) / weight))

        def score(texts: pa.Table, told: pa.Table) -> pa.Table:
            data, offsets = text_bytes(texts.column("text"))
            # The answers themselves are not sorted: they are the most of what a task holds.
            kinds, tables = told.column("kind").to_numpy(), []
            places = np.argsort(told.column("part").to_numpy())
            for kind, item, _, part in _chunk_items(data, offsets, None, parts):
                value = np.zeros(len(item), np.float64 if kind == _SEQUENCE else np.int64)
                order, at = np.argsort(part, kind="stable"), 0
                for row in places[kinds[places] == kind].tolist():
                    answer = _unpack(told.column("answers")[row].as_py(), value.dtype)
                    value[order[at:at + len(answer)]] = answer
                    at += len(answer)
                del order, part
                if kind == _WORD:
                    item, value = item[value > 0], np.log10((value[value > 0] + 0.1) / weight)
                tables.append((item, value))
            worth = np.zeros(len(texts))
            for keys, text in sequences(data, offsets):
                order = np.argsort(keys)
                keys = keys[order]
                # Each distinct sequence is looked up once.
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                answers = tables[0][1][np.searchsorted(tables[0][0], keys[starts])]
                worth += np.bincount(text[order], np.repeat(answers, np.diff(starts, append=len(keys))), len(texts))
            sums = {name: [] for name in ("tokens", "known", "base")}
            for lo, hi in blocks(offsets, PIECE):
                own, at = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
                hashes, first = words(own, at)
                hashes = hashes.view(np.int64)
                have, scores = tables[1]
                place = np.minimum(np.searchsorted(have, hashes), max(len(have) - 1, 0))
                hit = have[place] == hashes if len(have) else np.zeros(len(hashes), bool)
                base = np.where(hit, scores[place], unknown) if len(have) else np.full(len(hashes), unknown)
                total = lambda x, cuts: np.diff(np.concatenate([[0.0], np.cumsum(x)])[cuts])
                sums["tokens"].append(np.diff(first) + 1)
                sums["known"].append(total(hit, first).astype(np.int64) + (ends > 0))
                sums["base"].append(total(base, first) + end)
            joined = {k: np.concatenate(v) if v else np.zeros(0) for k, v in sums.items()}
            return pa.table({
                "doc_id": texts.column("doc_id"), "train": texts.column("train"),
                "n_tokens": joined["tokens"].astype(np.int64), "n_known": joined["known"].astype(np.int64),
                "train_tokens": np.full(len(texts), totals), "base_score": joined["base"], "score": worth,
                "bits_per_byte": -worth / np.log10(2) / (np.diff(offsets) + 1)})

        return materialize(rows.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
            lambda texts, told: release_memory(score(texts, told)), _SCORES.format(rows.schema["doc_id"].dataType.simpleString())), "text_scores")
