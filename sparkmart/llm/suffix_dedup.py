"""Remove byte strings that occur more than once in a corpus, found with sorted suffixes.

Suffixes are compared only where a repeat is possible. Each string of the given length has an anchor, the
inner string with the smallest hash, so equal strings have equal anchors. Neighbouring strings with one anchor
form a region. A region whose whole text occurs twice is a repeat throughout. Regions that share an anchor
but differ, such as those at the ends of a repeated passage, are sorted: a suffix array over a block of them
brings equal strings together, and the common prefixes of neighbours show which are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.links import block_pairs, in_blocks
from sparkmart.llm.shared import by_group, staged

LENGTH = 200
ANCHOR = 80
#: Bytes of regions whose suffixes are sorted together, and regions of one anchor in a block.
BLOCK_BYTES = 1 << 20
BLOCK_REGIONS = 2048
#: A byte that UTF-8 never contains, between regions.
_BREAK = b"\xff"
_PLACE_BITS = np.uint64(30)


def two_stage_suffixes(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes of ``data`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. Every other suffix follows its successor,
    so one scan over the buckets of first bytes, from the smallest, puts each into place.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # Equal bytes have the type of what follows the run; the last suffix is larger than the empty one.
    changes = np.flatnonzero(data[1:] != data[:-1])
    smaller = np.zeros(n, bool)
    smaller[changes] = data[changes] < data[changes + 1]
    ends = np.append(changes, n - 1)
    smaller = smaller[ends[np.searchsorted(ends, np.arange(n))]]
    raw = data.tobytes()
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    cuts = np.searchsorted(data[direct], np.arange(257)) if len(direct) else np.zeros(257, int)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[n - 1]].append(np.array([n - 1]))
    out = []

    def scan(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            first = data[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
            for part in np.split(before, starts[1:]):
                induced[data[part[0]]].append(part)

    for byte in range(256):
        done = 0
        while done < len(induced[byte]):
            wave = np.concatenate(induced[byte][done:])
            done = len(induced[byte])
            out.append(wave)
            scan(wave)
        own = direct[cuts[byte] : cuts[byte + 1]]
        out.append(own)
        scan(own)
    return np.concatenate(out)


def repeated_starts(regions: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Places, in the joined regions, where a string of ``length`` bytes starts that also starts elsewhere."""
    data = np.frombuffer(_BREAK.join(regions) + _BREAK * (length + 8), np.uint8)
    sizes = np.array([len(r) for r in regions])
    firsts = np.cumsum(np.append(0, sizes[:-1] + 1))
    whole = np.zeros(len(data) + 1, np.int64)
    fits = sizes >= length
    np.add.at(whole, firsts[fits], 1)
    np.add.at(whole, firsts[fits] + sizes[fits] - length + 1, -1)
    whole = np.cumsum(whole[:-1]) > 0
    order = two_stage_suffixes(data[: len(data) - length - 8], length)
    order = order[whole[order]]
    eight = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        eight |= data[k : len(data) - 7 + k].astype(np.uint64) << np.uint64(8 * k)
    pairs = np.arange(len(order) - 1)
    for shared in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[eight[order[pairs] + shared] == eight[order[pairs + 1] + shared]]
    return np.unique(np.concatenate([order[pairs], order[pairs + 1]]))


def _regions(texts: w.Texts, length: int) -> tuple[np.ndarray, ...] | None:
    """Owner, first and last string start, anchor hash and text hash of each region of a chunk."""
    data, bounds = texts.data, texts.bounds
    if len(data) < length:
        return None
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(w.BYTE_WEIGHTS[data] * w.powers(w.BASE, len(data)), out=sums[1:])
    back = w.powers(w.INVERSE, len(data) + 1)
    grams = w.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    # The place breaks ties, so the first of equal anchors counts, wherever the string lies.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
    valid = np.zeros(len(data) + 1, np.int64)
    fits = np.diff(bounds) >= length
    np.add.at(valid, bounds[:-1][fits], 1)
    np.add.at(valid, bounds[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[: len(anchors)]) > 0)
    if not len(starts):
        return None
    anchors = anchors[starts]
    fresh = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]
    text = w.mix((sums[last + length] - sums[first]) * back[first])
    owner = np.searchsorted(bounds, first, side="right") - 1
    return owner, first - bounds[owner], last - bounds[owner], grams[anchors[fresh]], text


def regions(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(anchor, region, doc_id, first, last): string starts ``first`` to ``last`` that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in w.chunks(batch.column(1)):
                if found := _regions(texts, length):
                    owner, first, last, anchor, text = found
                    columns = [anchor.view(np.int64), text.view(np.int64), ids[texts.first + owner].astype(np.int64)]
                    columns += [first.astype(np.int32), last.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "region", "doc_id", "first", "last"])

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(run, "anchor long, region long, doc_id long, first int, last int")


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                data = text.as_py().encode()
                rows += [(r["anchor"], r["region"], data[r["first"] : r["last"] + length]) for r in wanted]
            columns = list(zip(*rows, strict=True)) if rows else [[], [], []]
            types = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["component", "node", "bytes"])

    return run


def _sort_block(length: int):
    def work(group: pa.Table) -> pa.Table | None:
        """Runs of repeated string starts in each region of a block, counted from the region's first."""
        texts = group["bytes"].to_pylist()
        starts = repeated_starts(texts, length)
        if not len(starts):
            return None
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        owner = np.searchsorted(firsts, starts, side="right") - 1
        fresh = np.flatnonzero(np.concatenate([[True], (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])]))
        ends = np.append(fresh[1:], len(starts)) - 1
        owner = owner[fresh]
        return pa.table(
            {
                "anchor": group["component"].to_numpy()[owner],
                "region": group["node"].to_numpy()[owner],
                "low": (starts[fresh] - firsts[owner]).astype(np.int32),
                "high": (starts[ends] - firsts[owner]).astype(np.int32),
            }
        )

    return work


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, ranges): byte ranges covered by strings of ``length`` bytes that also start elsewhere."""
    found = regions(docs, length)
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    hits = staged(found.join(staged(shared, "anchors"), "anchor"), "regions")
    texts = hits.groupBy("anchor", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("at")
    )
    texts = staged(texts, "distinct-regions")
    mixed = texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    mixed = mixed.where("kinds > 1 AND least = 1").select("anchor")
    unsure = texts.join(mixed, "anchor")
    wanted = unsure.select("at.doc_id", F.struct("anchor", "region", "at.first", "at.last").alias("part"))
    wanted = wanted.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("part").alias("parts"))
    sources = docs.select("doc_id", "text").where("text IS NOT NULL").join(wanted, F.col("doc_id") == F.col("owner"))
    cut = staged(sources.select("text", "parts").mapInArrow(_cut(length), "component long, node long, bytes binary"), "region-texts")
    size = cut.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0)).alias("size")).first()["size"]
    members = in_blocks(cut.select("component", "node").distinct(), BLOCK_REGIONS)
    # Pairs of blocks stay apart: a region that met its own copy from another pair would count as repeated.
    members = members.withColumn("apart", F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.lit(0)))
    placed = block_pairs(members.join(cut, ["component", "node"]))
    place = F.pmod(F.xxhash64("component", "low", "high"), F.lit(size // BLOCK_BYTES + 1)).alias("place")
    runs = by_group(
        placed.select("component", "node", "bytes", place, "apart", "low", "high"),
        ["place", "apart", "low", "high"],
        _sort_block(length),
        "anchor long, region long, low int, high int",
    )
    whole = texts.where("n > 1").select("anchor", "region", F.lit(0).alias("low"), (F.col("at.last") - F.col("at.first")).alias("high"))
    covered = hits.join(runs.union(whole), ["anchor", "region"])
    start = (F.col("first") + F.col("low")).alias("start")
    end = (F.col("first") + F.col("high") + length).alias("end")
    return covered.select("doc_id", F.struct(start, end).alias("range")).groupBy("doc_id").agg(F.collect_set("range").alias("ranges"))


def _kept(data: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate runs were removed."""
    parts, done, runs = [], 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if start > done or not runs:
            parts.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*parts, data[done:]]), runs


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the bytes left in ``kept`` and what was removed.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed, at all its
    places. A null text counts as empty. Every row is a text of its own, also without an id or with the id of
    another; so a row that occurs twice loses all strings of that length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                kept, n = _kept(data, ranges)
                rows.append((len(data), len(data) - len(kept), n, kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Equal keys mean equal rows, which lose the same bytes.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    ranges = repeated_ranges(keyed.select(F.col("key").alias("doc_id"), "text"), length)
    joined = keyed.join(ranges.withColumnRenamed("doc_id", "key"), "key", "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 200 bytes take from each document, with a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
