"""Self-join of texts by the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Texts with the same words in the same order form a class; its smallest id stands for it.
2. Representatives whose MinHash values agree in a whole band meet in a candidate group.
3. Within a group, pairs compare their MinHash values a few at a time. A pair is dropped as soon as the
   posterior probability of reaching the threshold falls below a tolerance; the rest is verified exactly.

Large groups are split into blocks, and each pair of blocks is a task's work of its own. Pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.links import block_pairs, in_blocks, overlaps, smallest_reachable
from sparkmart.llm.shared import by_group, staged
from sparkmart.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: With 20 bands of 5 values a pair at the threshold is missed once in 2,800 times.
BANDS = 20
BAND_ROWS = 5
#: MinHash values compared at a time, and in all, before a pair is verified.
STEP = 16
COMPARED = 96
TOLERANCE = 1e-5
#: Texts of a group that one task compares with as many others.
BLOCK = 512


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Fewest equal values, after each number compared, with which a pair is still a candidate.

    The prior is uniform, so the posterior after m of n matches is a Beta(m + 1, n - m + 1) distribution, and
    its mass above the threshold is a binomial sum.
    """
    out = {}
    for n in range(STEP, COMPARED + 1, STEP):
        mass = np.cumsum([comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 2)])
        out[n] = next(m for m in range(n + 1) if mass[m] >= tolerance)
    return out


def candidates(signature: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of rows survive the incremental comparison, as places in ``pairs``."""
    left, right = pairs
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int16)
    for n, least in least_matches(threshold).items():
        part = signature[:, n - STEP : n]
        matches[alive] += (part[left[alive]] == part[right[alive]]).sum(axis=1, dtype=np.int16)
        alive = alive[matches[alive] >= least]
        if not len(alive):
            break
    return alive


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, first, second, bands): two hashes of all words in order, and the band keys, of texts with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.chunks(batch.column(1)):
                found = w.words(texts)
                runs, bounds = w.shingles(found.hashes, found.bounds, SHINGLE_WORDS)
                keys = w.band_keys(w.signatures(runs, bounds, BANDS * BAND_ROWS), BANDS)
                hashes = [w.sequence_hash(found.hashes, found.bounds, seed).view(np.int64) for seed in (0, 1)]
                out = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, texts.last - texts.first),
                        *map(pa.array, hashes),
                        w.long_lists(keys.ravel(), np.arange(0, keys.size + 1, BANDS)),
                    ],
                    ["doc_id", "first", "second", "bands"],
                )
                yield out.filter(pa.array(np.diff(found.bounds) > 0))

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(run, "doc_id long, first long, second long, bands array<long>")


def _own_texts(group: pa.Table) -> np.ndarray:
    """Which rows hold the text that stands for their id, where rows repeat an id with different texts."""
    hashes = []
    for texts in w.chunks(group["text"].combine_chunks()):
        found = w.words(texts)
        hashes.append(w.sequence_hash(found.hashes, found.bounds).view(np.int64))
    return np.concatenate(hashes) == group["first"].to_numpy()


def _verify(group: pa.Table) -> pa.Table | None:
    """Links among the texts of one pair of blocks: per text their number, and the smallest id that they reach."""
    ids, start = np.unique(group["id"].to_numpy(), return_index=True)
    if len(ids) < group.num_rows:
        group = group.filter(pa.array(_own_texts(group)))
        ids, start = np.unique(group["id"].to_numpy(), return_index=True)
    group = group.take(pa.array(start))
    blocks, copies = group["block"].to_numpy(), group["copies"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    runs, owners, signed = [], [], []
    for texts in w.chunks(group["text"].combine_chunks()):
        found = w.words(texts)
        own, bounds = w.shingles(found.hashes, found.bounds, SHINGLE_WORDS)
        runs.append(own)
        owners.append(np.repeat(np.arange(texts.first, texts.last), np.diff(bounds)))
        signed.append(w.signatures(own, bounds, COMPARED))
    left, right = np.triu_indices(len(ids), 1)
    if low != high:
        across = blocks[left] != blocks[right]
        left, right = left[across], right[across]
    alive = candidates(np.concatenate(signed), (left, right))
    if not len(alive):
        return None
    left, right = left[alive], right[alive]
    shared = overlaps(np.concatenate(runs), np.concatenate(owners), len(ids))
    sizes = np.diag(shared)
    both = shared[left, right]
    near = both >= THRESHOLD * (sizes[left] + sizes[right] - both) - 1e-3
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[left[near], right[near]] = linked[right[near], left[near]] = True
    some = linked.any(axis=1)
    return pa.table(
        {
            "id": pa.array(ids[some]),
            "links": pa.array((linked @ copies.astype(np.int64))[some]),
            "reached": pa.array(ids[smallest_reachable(linked)][some]),
        }
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``class_id``, the smallest id that links reach, and ``n_links``, its own links.

    Two documents are linked if the Jaccard similarity of their five-word shingles is 0.8 or more; exact
    copies count. ``representative`` is the smallest id among copies, and ``kept`` is true for one document
    of each class. Documents without words are linked with nothing. Rows with a null id are left out; rows
    that repeat an id count as one document, with the text whose hash is smallest.
    """
    sketched = staged(sketches(docs), "sketches")
    one = sketched.groupBy("doc_id").agg(F.min(F.struct("first", "second")).alias("words"))
    classes = one.groupBy("words").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    members = one.join(staged(classes, "representatives"), "words").select("doc_id", "id", "copies", "words")
    members = staged(members.select("doc_id", "id", "copies", "words.first", "words.second"), "classes")
    heads = members.where("doc_id = id").select("id", "copies", "first", "second")
    own = [F.col("doc_id") == F.col("id"), sketched["first"] == heads["first"], sketched["second"] == heads["second"]]
    banded = sketched.join(heads, own).select("id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("band", "b")
    groups = connected_components(banded.join(met, "band").where("id != b").select(F.col("id").alias("a"), "b"))

    placed = in_blocks(groups, BLOCK).join(heads, F.col("node") == F.col("id"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(placed.drop("doc_id"), F.col("doc_id") == F.col("id"))
    paired = block_pairs(texts.select("id", "text", "first", "copies", "component", "block", "blocks"))
    found = staged(by_group(paired, ["component", "low", "high"], _verify, "id long, links long, reached long"), "links")
    near = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    linked = near.join(reached, F.col("id") == F.col("node"), "left").select(F.col("id").alias("head"), "links", "component")
    out = members.join(linked, F.col("id") == F.col("head"), "left").select(
        "doc_id",
        F.coalesce("component", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("id").alias("representative"),
    )
    alone = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(members.select("doc_id"), "doc_id", "left_anti")
    out = out.unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("representative"))
    )
    return out.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each class, and all rows without an id.

    Of rows that repeat an id, the one whose hash is smallest stays.
    """
    others = staged(near_duplicates(docs).where("NOT kept").select("doc_id"), "other-copies")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    repeated = staged(repeated, "repeated-ids")
    once = docs.join(others.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    again = docs.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti")
    again = again.groupBy("doc_id").agg(F.min_by(row, F.xxhash64("text")).alias("row")).select("row.*")
    return once.union(again)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
