"""Score texts by context-tree weighting over bytes.

Each byte is eight binary decisions. For every decision a tree of contexts, the bytes before it, holds a
Krichevsky-Trofimov estimate at each depth, and the weighting mixes the estimates of all depths by how well they
have coded the training texts.

The model is a table that grows with the corpus: one row per string of a context and its next byte. The tree is
weighted in layers of two bytes of context. Subtrees of a layer are independent, so tasks work on some each: first
from the longest contexts up, to weigh them, then back down, to mix the estimates. Texts are scored in parts, each
joined with the strings that occur in it: a task holds the strings of one part and reads the texts in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.shared import by_group, staged

DEPTH = 5
#: Bytes of context at which the tree is cut into layers. A subtree holds at most 256**3 strings.
CUTS = (3, 1, 0)
#: Strings or nodes that a task weighs at a time, besides those of one subtree.
PLACE_ROWS = 1 << 18
#: Bytes of texts that are joined with their strings together; a longer text stands alone.
PART_BYTES = 1 << 25
#: Bytes of texts that a task works on at a time, in arrays of many times that size; a longer text stands alone.
CHUNK_BYTES = 1 << 18
#: Tokens whose counts every task holds; the counts of all others are joined.
MAX_TOKENS = 1 << 20
_EDGE = 0xFF
_END_TOKEN = np.uint64(0x5EED)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
U64 = np.uint64


def lowered(texts: w.Texts) -> w.Texts:
    """The texts with A to Z in lower case."""
    return texts._replace(data=_LOWER[texts.data])


def strings(texts: w.Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte with the ``depth`` bytes before it, nearest first, and where each text begins.

    Texts are led and ended by a byte that UTF-8 never contains; the ending one is coded like any other.
    """
    sizes = np.diff(texts.bounds)
    data = np.full(len(texts.data) + depth * (len(sizes) + 1), _EDGE, np.uint8)
    place = np.arange(len(texts.data)) + depth * (np.repeat(np.arange(len(sizes)), sizes) + 1)
    data[place] = texts.data
    coded = np.zeros(len(data) + 1, bool)
    coded[place] = True
    coded[texts.bounds[1:] + depth * np.arange(1, len(sizes) + 1)] = True
    coded = np.flatnonzero(coded)
    out = data[coded].astype(U64)
    for k in range(depth):
        out |= data[coded - 1 - k].astype(U64) << U64(8 * (depth - k))
    return out, texts.bounds + np.arange(len(sizes) + 1)


def counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    if not keys:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(joined), 1), bool), joined[1:] != joined[:-1]]))
    return joined[starts], np.add.reduceat(np.concatenate(counts)[order], starts) if len(starts) else np.zeros(0, np.int64)


def _add(keys: list[np.ndarray], counts: list[np.ndarray], key: np.ndarray, n: np.ndarray) -> None:
    """Add distinct keys and their counts. They are merged with those before that are no larger, so little is held twice."""
    keys.append(key)
    counts.append(n)
    while len(keys) > 1 and len(keys[-2]) <= 2 * len(keys[-1]):
        key, n = counted(keys[-2:], counts[-2:])
        keys[-2:], counts[-2:] = [key], [n]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after five steps up."""
    step = np.log(x)
    for k in range(1, 5):
        step += np.log(x + k)
    y = x + 5
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - step


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of any sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Nodes(NamedTuple):
    """Contexts with the first bits of a byte, sorted: how often a zero and a one followed, and the weighted log probability."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray


def bit_nodes(keys: np.ndarray, counts: np.ndarray, level: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes that decide the bit at ``level`` of each string's last byte, the node of each string, and its bit."""
    byte = keys & U64(255)
    prefix = (U64(1) << U64(level)) | (byte >> U64(8 - level))
    bit = ((byte >> U64(7 - level)) & U64(1)).astype(bool)
    node, place = np.unique((prefix << U64(8 * DEPTH)) | (keys >> U64(8)), return_inverse=True)
    ones = np.bincount(place, np.where(bit, counts, 0), len(node))
    zeros = np.bincount(place, np.where(bit, 0, counts), len(node))
    return Nodes(node, zeros, ones, _block(zeros, ones)), place, bit


def climb(nodes: Nodes, steps: int) -> tuple[Nodes, list[tuple[np.ndarray, ...]]]:
    """Shorten the contexts ``steps`` times; also what ``descend`` needs of each step."""
    passed = []
    for _ in range(steps):
        shorter = nodes.node >> U64(8)
        fresh = np.concatenate([[True], shorter[1:] != shorter[:-1]])
        starts = np.flatnonzero(fresh)
        zeros, ones, below = (np.add.reduceat(c, starts) for c in nodes[1:])
        own = _block(zeros, ones)
        passed.append((np.cumsum(fresh) - 1, zeros, ones, np.exp(np.clip(own - below, -700, 700))))
        nodes = Nodes(shorter[starts], zeros, ones, np.logaddexp(own, below) - math.log(2))
    return nodes, passed


def descend(passed: list[tuple[np.ndarray, ...]], mixed: np.ndarray) -> np.ndarray:
    """Mix the estimates of a one from short contexts to long ones.

    The rows of ``mixed`` hold, for each node, what shorter contexts add, the share left to this one and longer
    ones, and the probability if none of them was seen in training.
    """
    for parent, zeros, ones, ratio in reversed(passed):
        added, share, here = _estimate(mixed, zeros, ones)
        added, share = added + share * (ratio / (ratio + 1)) * (ones + 0.5) / (zeros + ones + 1), share / (ratio + 1)
        mixed = np.stack([added, share, here])[:, parent]
    return mixed


def _estimate(mixed: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
    """``mixed`` after contexts without training texts gave up their share, and the probability of a one up to here."""
    added, share, before = mixed
    seen = zeros + ones > 0
    added, share = np.where(seen, added, before), np.where(seen, share, 0.0)
    return added, share, added + share * (ones + 0.5) / (zeros + ones + 1)


_NODES = "node long, zeros double, ones double, weighted double"
_MIXED = "node long, added double, share double, before double"


def _table(schema: str, node: np.ndarray, *values: np.ndarray) -> pa.Table:
    names = [f.split()[0] for f in schema.split(", ")]
    return pa.table(dict(zip(names, [node.view(np.int64), *values], strict=True)))


def _split(group: pa.Table, column: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows of a group that have ``column``, and what the others say about shorter contexts, by node."""
    own = group[column].is_valid()
    above = group.filter(pc.invert(own)).sort_by("node")
    return group.filter(own), above["node"].to_numpy().view(U64), np.stack([above[c].to_numpy() for c in ("added", "share", "before")])


def _nodes(group: pa.Table) -> Nodes:
    group = group.sort_by("node")
    return Nodes(group["node"].to_numpy().view(U64), *(group[c].to_numpy() for c in ("zeros", "ones", "weighted")))


def _weigh_strings(group: pa.Table) -> pa.Table:
    keys, counts = group["key"].to_numpy().view(U64), group["n"].to_numpy()
    tops = [climb(bit_nodes(keys, counts, level)[0], DEPTH - CUTS[0])[0] for level in range(8)]
    return _table(_NODES, *(np.concatenate(c) for c in zip(*tops, strict=True)))


def _mix_strings(group: pa.Table) -> pa.Table:
    own, above, mixed = _split(group, "key")
    keys, counts = own["key"].to_numpy().view(U64), own["n"].to_numpy()
    total = np.zeros(len(keys))
    for level in range(8):
        nodes, place, bit = bit_nodes(keys, counts, level)
        top, passed = climb(nodes, DEPTH - CUTS[0])
        one = _estimate(descend(passed, mixed[:, np.searchsorted(above, top.node)]), nodes.zeros, nodes.ones)[2][place]
        total += np.log10(np.where(bit, one, 1 - one))
    return pa.table({"key": own["key"], "weight": total.astype(np.float32)})


def _weigh_nodes(steps: int):
    return lambda group: _table(_NODES, *climb(_nodes(group), steps)[0])


def _mix_nodes(steps: int):
    def work(group: pa.Table) -> pa.Table:
        own, above, mixed = _split(group, "zeros")
        nodes = _nodes(own)
        top, passed = climb(nodes, steps)
        return _table(_MIXED, nodes.node, *descend(passed, mixed[:, np.searchsorted(above, top.node)]))

    return work


def string_weights(counts: DataFrame) -> DataFrame:
    """(key, weight): the log10 probability of each string's last byte after its context, from (key, n).

    Strings that only other texts hold have a count of 0, which changes no other weight.
    """

    def placed(df: DataFrame, context: Column, places: int) -> DataFrame:
        return df.withColumn("place", F.pmod(F.xxhash64(context), F.lit(places)))

    def context(kept: int, depth: int) -> Column:
        """The ``kept`` nearest bytes of a node's context of ``depth`` bytes."""
        return F.shiftright("node", 8 * (depth - kept)).bitwiseAND(256**kept - 1)

    def places(df: DataFrame) -> int:
        return df.count() // PLACE_ROWS + 1

    first = F.shiftright("key", 8 * (DEPTH + 1 - CUTS[0]))
    n_places = [places(counts)]
    layers = [staged(by_group(placed(counts, first, n_places[0]), ["place"], _weigh_strings, _NODES), "nodes")]
    for depth, kept in zip(CUTS[:-2], CUTS[1:-1], strict=True):
        n_places.append(places(layers[-1]))
        rows = placed(layers[-1], context(kept, depth), n_places[-1])
        layers.append(staged(by_group(rows, ["place"], _weigh_nodes(depth - kept), _NODES), "nodes"))

    # The last layer has at most 256 contexts with 255 nodes each. Above it stands the estimate without context.
    roots = counts.sparkSession.range(1, 256).select(F.col("id").alias("node"), F.lit(0.0).alias("added"), F.lit(1.0).alias("share"), F.lit(0.5).alias("before"))
    n_places.append(1)
    mixed = roots
    for layer, depth, kept, n in reversed(list(zip(layers, CUTS[:-1], CUTS[1:], n_places[1:], strict=True))):
        rows = placed(layer, context(kept, depth), n).unionByName(placed(mixed, context(kept, kept), n), allowMissingColumns=True)
        mixed = staged(by_group(rows, ["place"], _mix_nodes(depth - kept), _MIXED), "mixed")
    above = placed(mixed, context(CUTS[0], CUTS[0]), n_places[0])
    rows = placed(counts, first, n_places[0]).unionByName(above, allowMissingColumns=True)
    return by_group(rows, ["place"], _mix_strings, "key long, weight float")


class Table(NamedTuple):
    """Numbers by 64-bit key, in open addressing; a key of all ones marks a free slot."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        bits = max(4, (3 * len(keys) // 2).bit_length())
        out = cls(np.full(1 << bits, ~U64(0)), np.zeros(1 << bits, values.dtype))
        place, left = out._first(keys), np.arange(len(keys))
        while len(left):
            at = place[left]
            free = out.keys[at] == ~U64(0)
            out.keys[at[free]] = keys[left[free]]
            done = out.keys[at] == keys[left]
            out.values[at[done]] = values[left[done]]
            left = left[~done]
            place[left] = (place[left] + 1) & (len(out.keys) - 1)
        return out

    def _first(self, keys: np.ndarray) -> np.ndarray:
        shift = U64(65 - len(self.keys).bit_length())
        return ((keys * U64(w.BASE)) >> shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 if absent, and whether it is there."""
        place = self._first(keys)
        held = self.keys[place]
        left = np.flatnonzero((held != keys) & (held != ~U64(0)))
        while len(left):
            place[left] = (place[left] + 1) & (len(self.keys) - 1)
            held[left] = self.keys[place[left]]
            left = left[(held[left] != keys[left]) & (held[left] != ~U64(0))]
        known = held == keys
        return np.where(known, self.values[place], 0), known


def _tokens(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, each followed by one end."""
    found = w.words(texts)
    return np.insert(found.hashes, found.bounds[1:], _END_TOKEN), found.bounds + np.arange(len(found.bounds))


def _dealt(docs: DataFrame, held_out: Column) -> DataFrame:
    """The rows, numbered, in parts of neighbours with about ``PART_BYTES`` of text."""
    fields = "part long, row long, doc_id long, held_out boolean, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows, size = TaskContext.get().partitionId() << 33, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64))
            columns = [pa.array(first + sizes // PART_BYTES), pa.array(np.arange(first + rows, first + rows + batch.num_rows)), *batch.columns]
            rows, size = rows + batch.num_rows, int(sizes[-1])
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, fields)


def _runs(part: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal numbers begins and ends."""
    marks = (np.flatnonzero(part[1:] != part[:-1]) + 1).tolist()
    return list(zip([0, *marks], [*marks, len(part)], strict=True)) if len(part) else []


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct strings of each part (part, text, held_out), and how often training texts hold them."""
    keys, counts, last = [], [], None

    def out() -> pa.RecordBatch:
        key, n = counted(keys, counts)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), last)), pa.array(key.view(np.int64)), pa.array(n)], ["part", "key", "n"])

    for batch in batches:
        part = batch.column(0).to_numpy()
        held = batch.column(2).to_numpy(zero_copy_only=False).astype(U64)
        for start, end in _runs(part):
            if keys and part[start] != last:
                yield out()
                keys, counts = [], []
            last = part[start]
            for texts in w.chunks(batch.column(1).slice(start, end - start), CHUNK_BYTES):
                own, bounds = strings(lowered(texts), DEPTH)
                # The lowest bit marks held-out texts, so that one sort counts the others.
                own = np.sort((own << U64(1)) | np.repeat(held[start + texts.first : start + texts.last], np.diff(bounds)))
                key = own >> U64(1)
                starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                _add(keys, counts, key[starts], np.add.reduceat(1 - (own & U64(1)).astype(np.int64), starts))
    if keys:
        yield out()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = [], []
        for texts in w.chunks(batch.column(0), CHUNK_BYTES):
            _add(keys, counts, *np.unique(_tokens(lowered(texts))[0], return_counts=True))
        if keys:
            key, n = counted(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _frequent(tokens: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Occurrences and kinds of all tokens, and the most frequent ones, at most ``MAX_TOKENS``, with their counts."""
    sizes = tokens.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n")).collect()
    least, held = 63, 0
    for r in sorted(sizes, key=lambda r: -r["size"]):
        held += r["kinds"]
        if held > MAX_TOKENS:
            break
        least = r["size"]
    table = tokens.where(F.col("n") >= 2**least).select("key", "n").toArrow()
    return sum(r["n"] for r in sizes), sum(r["kinds"] for r in sizes), table["key"].to_numpy().view(U64), table["n"].to_numpy()


_SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, "
    "n_strings long, rare array<long>"
)


def _score_parts(batches: Iterator[pa.RecordBatch], tokens: Table, smoothed: int) -> Iterator[pa.RecordBatch]:
    """Score the texts of each part, from rows (part, key, weight, doc) that bring its strings before its texts.

    Texts are scored as they come, so no more than one batch of them is held.
    """
    keys, weights, last, held = [], [], None, None
    for batch in batches:
        part = batch.column(0).to_numpy()
        for start, end in _runs(part):
            if part[start] != last:
                keys, weights, last, held = [], [], part[start], None
            key, weight, doc = (c.slice(start, end - start) for c in batch.columns[1:])
            n = doc.null_count
            if n:
                # Copies, because the rows of strings take several times the room of these columns.
                keys.append(key[:n].to_numpy().view(U64).copy())
                weights.append(weight[:n].to_numpy().copy())
            if n < len(doc):
                if held is None:
                    held = Table.of(np.concatenate(keys), np.concatenate(weights))
                    keys, weights = [], []
                yield from _score_docs(doc[n:], held, tokens, smoothed)


def _score_docs(docs: pa.StructArray, weights: Table, tokens: Table, smoothed: int) -> Iterator[pa.RecordBatch]:
    *others, column = docs.flatten()
    for texts in w.chunks(column, CHUNK_BYTES):
        texts = lowered(texts)
        own, bounds = strings(texts, DEPTH)
        probability = np.add.reduceat(weights.find(own)[0].astype(np.float64), bounds[:-1])
        own, starts = _tokens(texts)
        count, known = tokens.find(own)
        rare = np.flatnonzero(~known)
        columns = [
            *(c.slice(texts.first, texts.last - texts.first) for c in others),
            pa.array(np.diff(starts)),
            pa.array(np.add.reduceat(known.astype(np.int64), starts[:-1])),
            pa.array(np.add.reduceat(np.where(known, np.log10((count + 1) / smoothed), 0), starts[:-1])),
            pa.array(probability),
            pa.array(np.diff(bounds)),
            w.long_lists(own[rare].view(np.int64), np.searchsorted(rare, starts)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _SCORED.split(", ")])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all rows of ``docs`` (doc_id, text) under a model of the rows not held out.

    ``score`` is that of the context tree, for the bytes of the text and its end, and ``code_bits`` the code
    length per byte. ``base_score`` is that of independent tokens with add-one smoothing. A null text is empty:
    only its end is scored. Repeated rows are scored each on its own. Very long texts are scored whole, each in a
    part of its own. Tokens are compared by 64-bit hashes.
    """
    rows = staged(_dealt(docs, held_out), "parts")
    found = staged(rows.select("part", "text", "held_out").mapInArrow(_count_strings, "part long, key long, n long"), "part-strings")
    weights = string_weights(staged(found.groupBy("key").agg(F.sum("n").alias("n")), "strings"))

    training = rows.where("NOT held_out").select("text")
    tokens = staged(training.mapInArrow(_count_tokens, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "tokens")
    n, kinds, *known_tokens = _frequent(tokens)
    frequent = docs.sparkSession.sparkContext.broadcast(Table.of(*known_tokens))
    smoothed = n + kinds + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_parts(batches, frequent.value, smoothed)

    # Most rows are strings, so a text's columns are one struct, which takes little room where it is missing.
    whole = rows.select("part", F.struct("row", "doc_id", "held_out", "text").alias("doc"))
    parts = found.join(weights, "key").select("part", "key", "weight").unionByName(whole, allowMissingColumns=True)
    parts = parts.repartition("part").sortWithinPartitions("part", F.col("doc").isNotNull())
    scored = staged(parts.mapInArrow(score, _SCORED), "scored")
    rest = scored.select("row", F.explode("rare").alias("key")).join(tokens, "key", "left")
    rest = rest.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(smoothed)))).alias("more"), F.count("n").alias("more_known")
    )
    return scored.join(rest, F.col("row") == F.col("of"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_strings")).alias("code_bits"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
