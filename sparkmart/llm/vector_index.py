"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut in halves. Each half has a codebook of its own, and the pairs of
nearest codewords form a grid of cells. A search visits the cells around a vector in the order of a lower
bound on the distance to anything in them, and stops where that bound passes the search radius, so it
reaches every vector within the radius.

Only a sketch of 16 bytes goes to each visited cell. Sketches never lie farther apart than their vectors, but for
rounding, so they show which vectors may have a near one in a cell. Those follow whole and are compared by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.shared import by_group, staged
from sparkmart.operators.components import connected_components

COSINE = 0.98
#: Vectors, chosen by a hash, from which the codebooks are learned.
SAMPLE_ROWS = 20_000
#: Codewords per half: about one cell for so many vectors, within bounds. Comparing sketches costs less than sending
#: them to more cells.
ROWS_PER_CELL = 20_000
CODEWORDS = (4, 128)
#: Vectors of a cell that one task compares with as many others, and how many of them at a time.
BLOCK, CHUNK = 8192, 512
#: Directions of a sketch, a byte each, and the steps from 0 to 1 in each of them.
SKETCH, STEPS = 16, 127


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one, in double precision; scaled by their largest component first, so none overflows."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of a sample, starting from evenly spread rows; at most one per distinct point."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(7).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T


def bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point, and squared lower bounds on its distance to each codeword's region.

    What lies nearer to codeword i than to k lies beyond the plane halfway between them; the bound is the
    distance to the farthest such plane among those of the point's nearest codewords.
    """
    squared = distances(points, centres)
    apart = np.sqrt(np.maximum(distances(centres, centres), 0))
    near = np.argsort(squared, axis=1)[:, :8]
    best = np.zeros_like(squared)
    for k in near.T:
        gap = np.where(apart[k] > 0, apart[k], np.inf)
        best = np.maximum(best, (squared - squared[np.arange(len(k)), k][:, None]) / (2 * gap))
    return near[:, 0], best**2


def visited(first: np.ndarray, second: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the grid in the order of their summed bounds, up to the squared radius."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    ends = np.searchsorted(second[b], radius - first[a], side="right")
    i, j = np.repeat(a, ends), b[np.concatenate([np.arange(e) for e in ends])] if ends.sum() else np.zeros(0, int)
    order = np.argsort(first[i] + second[j], kind="stable")
    return i[order], j[order]


def _reach(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that links of a two-sided matrix reach from each row and column."""
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], top).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], top).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def directions(sample: np.ndarray) -> np.ndarray:
    """The orthogonal directions in which a sample spreads most, as columns; columns of zeros if there are too few."""
    found = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :SKETCH]
    return np.pad(found, ((0, 0), (0, SKETCH - found.shape[1])))


def sketches(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Where vectors of length one lie along each axis, in whole steps."""
    return np.rint(vectors @ axes * STEPS).astype(np.int8)


def _meet(radius: float):
    # Each of two sketches is off by half a step along each axis.
    limit = (STEPS * np.sqrt(radius) + np.sqrt(SKETCH)) ** 2 + 1

    def work(group: pa.Table) -> pa.Table | None:
        """Residents and visitors of a cell that have a counterpart with a near sketch."""
        ids, low, high = (group[c].to_numpy() for c in ("id", "low", "high"))
        resident, inside = (group[c].to_numpy(zero_copy_only=False) for c in ("resident", "inside"))
        codes = np.column_stack([low, high]).view(np.int8).astype(np.float32)
        half, one = (codes**2).sum(axis=1) / 2, np.ones(len(codes), np.float32)
        # The product of a row of each is minus half the squared distance; all numbers are small enough to be exact.
        left, right = np.column_stack([codes, -half, one]), np.column_stack([codes, one, -half])
        here, guests = np.flatnonzero(resident), np.flatnonzero(~resident)
        met = np.zeros(len(ids), bool)
        for first in range(0, len(guests) if len(here) else 0, CHUNK):
            some = guests[first : first + CHUNK]
            near = left[some] @ right[here].T >= -limit / 2
            own = np.flatnonzero(inside[some])
            near[own] &= ids[some[own]][:, None] < ids[here]
            met[some] = near.any(axis=1)
            met[here] |= near.any(axis=0)
        return group.select(["label", "id", "cell", "resident", "inside"]).filter(pa.array(met)) if met.any() else None

    return work


def _in_blocks(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """``rows`` of cells, dealt into groups (label, cell, home, tour) of bounded size; ``crowds`` has the same residents and visitors.

    Residents and visitors are both split, and each block of one meets each block of the other.
    """
    blocks = lambda some: F.ceil(F.count_if(some) / BLOCK).cast("int")
    crowds = crowds.groupBy("label", "cell").agg(blocks(F.col("resident")).alias("homes"), blocks(~F.col("resident")).alias("tours"))
    rows = rows.join(crowds.where("homes > 0 AND tours > 0"), ["label", "cell"])
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rows = rows.withColumn("home", F.explode(F.when(F.col("resident"), own("homes")).otherwise(every("homes"))))
    rows = rows.withColumn("tour", F.explode(F.when(F.col("resident"), every("tours")).otherwise(own("tours"))))
    return rows.drop("homes", "tours")


def _compare(threshold: float):
    def work(group: pa.Table) -> pa.Table | None:
        """Links between a block of a cell's residents and a block of the vectors that visit it."""
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy().astype(np.int64)
        resident, inside = (group[c].to_numpy(zero_copy_only=False) for c in ("resident", "inside"))
        vectors = scaled(_matrix(group["embedding"]))
        here = np.flatnonzero(resident)
        out = []
        for first in range(0, len(ids), CHUNK):
            guests = np.arange(first, min(first + CHUNK, len(ids)))
            guests = guests[~resident[guests]]
            if not len(guests) or not len(here):
                continue
            linked = vectors[guests] @ vectors[here].T >= threshold
            # A pair in one cell would meet twice, so only the smaller id visits there.
            linked &= ~inside[guests][:, None] | (ids[guests][:, None] < ids[here][None, :])
            rows, columns = linked.any(axis=1), linked.any(axis=0)
            if not rows.any():
                continue
            linked, left, right = linked[rows][:, columns], guests[rows], here[columns]
            reached = _reach(linked, ids[left], ids[right])
            out += [(ids[left], linked @ copies[right], reached[0]), (ids[right], copies[left] @ linked, reached[1])]
        if not out:
            return None
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(("id", "links", "reached"), map(pa.array, columns), strict=True)))

    return work


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector (vec_id, embedding, label): its links, and the smallest id that links reach.

    Two vectors are linked if their labels are equal and their cosine is at least ``cosine``. Vectors without
    a label, of zero length, null, or with null or non-finite components are linked with nothing, and
    neither are vectors of different dimensions. Rows with a null id are left out; of rows that repeat an
    id, the one with the smallest label and vector counts.
    """
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = staged(rows.select("vec_id", "row.label", "row.embedding"), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct, "distinct")
    size = distinct.count()
    found = [r["embedding"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("embedding").collect()]
    dims = sorted({len(v) for v in found})
    few, many = CODEWORDS
    words = int(np.clip(np.sqrt(size / ROWS_PER_CELL), few, many))
    books, axes = {}, {}
    for dim in dims:
        sample = scaled(np.array([v for v in found if len(v) == dim]))
        books[dim] = tuple(codebook(half, words) for half in np.split(sample, [dim // 2], axis=1))
        axes[dim] = directions(sample)
    radius = 2 - 2 * cosine + 1e-9

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("embedding"))
            lengths = np.diff(lists.offsets.to_numpy())
            for dim in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == dim)))
                whole = scaled(_matrix(pa.chunked_array([part.column(part.schema.get_field_index("embedding"))])))
                codes = sketches(whole, axes.get(dim, np.eye(dim, SKETCH))).view(np.int64)
                halves = np.split(whole, [dim // 2], axis=1)
                # Dimensions that the sample lacks have a single cell.
                (one, first), (two, second) = (
                    bounds(half, book) for half, book in zip(halves, books.get(dim, [np.zeros((1, h.shape[1])) for h in halves]), strict=True)
                )
                own = (dim << 32) + one * many + two
                for start in range(0, part.num_rows, 256):
                    place, cells = [], []
                    for v in range(start, min(start + 256, part.num_rows)):
                        i, j = visited(first[v], second[v], radius)
                        cell = (dim << 32) + i * many + j
                        # Each pair of cells is compared once, from the vector in the smaller one.
                        cell = cell[cell >= own[v]]
                        place.append(np.full(len(cell) + 1, v))
                        cells += [own[v : v + 1], cell]
                    place, cells = np.concatenate(place), np.concatenate(cells)
                    resident = np.zeros(len(place), bool)
                    resident[np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))] = True
                    known = part.select(["label", "id"]).take(pa.array(place))
                    more = [cells, resident, ~resident & (cells == own[place]), codes[place, 0], codes[place, 1]]
                    yield pa.RecordBatch.from_arrays([*known.columns, *map(pa.array, more)], ["label", "id", *fields])

    fields = {"cell": "long", "resident": "boolean", "inside": "boolean", "low": "long", "high": "long"}
    kind = f"label {dict(distinct.dtypes)['label']}, id long"
    visits = lambda: distinct.select("label", "id", "embedding").mapInArrow(traverse, ", ".join([kind, *map(" ".join, fields.items())]))
    keys = ["label", "cell", "home", "tour"]
    met = by_group(_in_blocks(visits(), visits()), keys, _meet(radius), f"{kind}, cell long, resident boolean, inside boolean")
    met = staged(met.distinct(), "meetings")
    placed = _in_blocks(met.join(distinct.select("id", "copies", "embedding"), "id"), met)
    links = staged(by_group(placed, keys, _compare(cosine), "id long, links long, reached long"), "links")
    near = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    linked = near.join(reached, F.col("id") == F.col("node"), "left").drop("node")
    heads = distinct.join(linked, "id", "left").select("label", "embedding", "copies", "id", "links", "component")
    own = usable.select("vec_id", "label", "embedding").join(heads, ["label", "embedding"]).select("vec_id", "copies", "id", "links", "component")
    return rows.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        (F.coalesce("component", "id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
