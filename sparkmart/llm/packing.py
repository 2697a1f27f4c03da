"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Whole documents stay together where they fit. A document longer than a sequence first fills whole
sequences; its rest is packed like any other. A small share of the tokens is cut into short pieces, with
which differencing evens out the windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.vocabulary import marked_encoder

CAPACITY = 2048
#: Windows that are filled together; what is held in memory is this many sequences and one document.
GROUP_WINDOWS = 256
#: Length of the short pieces, and the windows for which one such piece is cut per round.
FILLER = 32
FILLERS_PER_WINDOW = 2
#: One window in so many is spare at first, for what differencing leaves uneven.
SPARE_SHARE = 150
END_ID = 1
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long"
)


def difference(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Deal items into ``windows`` lists with nearly equal total lengths.

    Every item begins as a partition of its own. The two partitions with the largest imbalance are merged,
    the fullest window of one with the emptiest of the other, until one partition is left.
    """
    if not len(lengths):
        return [[] for _ in range(windows)]
    follower = np.full(len(lengths), -1)
    heap = []
    for i, length in enumerate(lengths.tolist()):
        heap.append((-length, i, None))
    heapq.heapify(heap)
    serial = len(lengths)

    def opened(entry: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if entry[2] is not None:
            return entry[2]
        sums, heads = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], heads[0] = -entry[0], entry[1]
        return sums, heads, heads.copy()

    while len(heap) > 1:
        a, b = opened(heapq.heappop(heap)), opened(heapq.heappop(heap))
        sums = a[0] + b[0][::-1]
        heads, tails, more, last = a[1], a[2], b[1][::-1], b[2][::-1]
        joined = (heads >= 0) & (more >= 0)
        follower[tails[joined]] = more[joined]
        heads = np.where(heads >= 0, heads, more)
        tails = np.where(more >= 0, last, tails)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), serial, (sums, heads[order], tails[order])))
        serial += 1
    out = []
    for head in opened(heap[0])[1].tolist():
        items = []
        while head >= 0:
            items.append(head)
            head = int(follower[head])
        out.append(items)
    return out


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of items, none over ``capacity``; their number rises while differencing exceeds it."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    windows += windows // SPARE_SHARE
    while True:
        out = difference(lengths, windows)
        fullest = max(int(lengths[items].sum()) if items else 0 for items in out)
        if fullest <= capacity:
            return [items for items in out if items]
        windows += max(1, windows * (fullest - capacity) // (4 * capacity))


def cut(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int]]:
    """(document, start, length) pieces of at most ``capacity``; short ones come from the longest documents."""
    pieces = []
    for d, length in enumerate(lengths):
        whole = length // capacity * capacity
        pieces += [(d, s, capacity) for s in range(0, whole, capacity)]
        if length > whole:
            pieces.append((d, whole, length - whole))
    total = sum(lengths)
    wanted = FILLERS_PER_WINDOW * (total // capacity)
    rests = sorted((i for i, p in enumerate(pieces) if FILLER < p[2] < capacity), key=lambda i: -pieces[i][2])
    dropped = set()
    for i in rests:
        if wanted <= 0:
            break
        d, start, length = pieces[i]
        dropped.add(i)
        pieces += [(d, s, min(FILLER, start + length - s)) for s in range(start, start + length, FILLER)]
        wanted -= -(-length // FILLER)
    return [p for i, p in enumerate(pieces) if i not in dropped]


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], bytes]],
    capacity: int = CAPACITY,
    group_windows: int = GROUP_WINDOWS,
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its training sequence.

    ``docs``: doc_id, text; a null or empty text has only the closing id. ``encoder`` makes, in each task, a
    function from a text to its ids as little-endian 32-bit numbers. Repeated rows are packed each on its own.
    Each task packs its own rows, so nothing is shuffled; only its last group can be short.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, bytes]] = []
        tokens = 0

        def emptied() -> pa.RecordBatch:
            nonlocal sequence
            pieces = cut([len(ids) // 4 for _, ids in held], capacity)
            lengths = np.array([p[2] for p in pieces], np.int64)
            full = np.flatnonzero(lengths == capacity)
            rest = np.flatnonzero(lengths < capacity)
            windows = [[i] for i in full.tolist()] + [rest[w].tolist() for w in pack(lengths[rest], capacity)]
            rows = []
            for window in windows:
                offset, filled = 0, int(lengths[window].sum())
                for i in sorted(window):
                    d, start, length = pieces[i]
                    doc, ids = held[d]
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc, start, length, crc, len(ids) // 4, sequence, offset, filled))
                    offset += length
                sequence += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                held.append((doc, ids))
                tokens += len(ids) // 4
                if tokens >= group_windows * capacity:
                    yield emptied()
                    held, tokens = [], 0
        if held:
            yield emptied()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def training_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), marked_encoder(tokenizers))
