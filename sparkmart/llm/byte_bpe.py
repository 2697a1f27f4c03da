"""Byte-level BPE encoding and decoding as a reduction over a balanced tree.

Encodings form a monoid: the encodings of two neighbouring texts can be joined into that of the whole. A part
of a text is halved until its pieces are short; neighbours are joined by encoding a window around their
boundary anew, and the window grows until the tokens at its edges agree with those outside it. For these
vocabularies, where merges are applied in the order of ids, a sequence of tokens is the encoding of its
bytes exactly if each two neighbours are the encoding of theirs, so what lies outside such a window stays.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.vocabulary import REMEMBERED, SPLIT_PATTERN, Remembered, rank_file, ranks, separable

#: Bytes up to which merges are applied directly.
LEAF_BYTES = 8
#: Bytes up to which a window is merged one place at a time.
DIRECT_BYTES = 128
_FIELDS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairCodec:
    """Encodes and decodes with one vocabulary of token bytes and ids."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.vocabulary = vocabulary
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            self.tokens[rank] = token
        self.numbers = [str(i) for i in range(len(self.tokens))]
        self._stable: dict[tuple[int, int], bool] = {}
        self._leaves: dict[bytes, list[int]] = {}
        split = regex.compile(SPLIT_PATTERN).findall
        self._words = Remembered(lambda word: tuple(i for part in split(word) for i in self.reduced(part.encode())))

    def merged(self, data: bytes) -> list[int]:
        """Merge neighbouring parts, lowest id first, until no merge is left."""
        if len(data) > DIRECT_BYTES:
            return self._merged_at_once(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        vocabulary = self.vocabulary
        while len(parts) > 1:
            best, place = None, -1
            for i in range(len(parts) - 1):
                rank = vocabulary.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, place = rank, i
            if best is None:
                break
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return [vocabulary[p] for p in parts]

    def _merged_at_once(self, data: bytes) -> list[int]:
        """Like ``merged``, but all places of the lowest id are merged in one step.

        Merges of a new token have higher ids, so none of them could come in between. Long windows only arise where a
        text repeats itself, and then few ids occur.
        """
        ids = np.array([self.vocabulary[bytes([b])] for b in range(256)])[np.frombuffer(data, np.uint8)]
        ranks: dict[int, int] = {}
        size = none = len(self.tokens)
        while len(ids) > 1:
            kinds, place = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)
            for kind in kinds.tolist():
                if kind not in ranks:
                    ranks[kind] = self.vocabulary.get(self.tokens[kind // size] + self.tokens[kind % size], none)
            rank = np.array([ranks[kind] for kind in kinds.tolist()])
            best = rank.min()
            if best == none:
                break
            hits = np.flatnonzero(rank[place] == best)
            # Of hits that overlap, every second one counts, from the left.
            starts = np.flatnonzero(np.concatenate([[True], np.diff(hits) > 1]))
            runs = np.arange(len(hits)) - np.repeat(starts, np.diff(np.append(starts, len(hits))))
            hits = hits[runs % 2 == 0]
            ids[hits] = best
            ids = np.delete(ids, hits + 1)
        return ids.tolist()

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their bytes."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) >= REMEMBERED:
                self._stable.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self._stable[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts, from theirs."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            window = self.merged(b"".join(map(self.tokens.__getitem__, left[-before:] + right[:after])))
            fits_left = before == len(left) or self.stable(left[-before - 1], window[0])
            fits_right = after == len(right) or self.stable(window[-1], right[after])
            if fits_left and fits_right:
                return left[: len(left) - before] + window + right[after:]
            before, after = before << (not fits_left), after << (not fits_right)

    def reduced(self, data: bytes) -> list[int]:
        """Encode both halves and join them; short pieces are merged directly and remembered."""
        if len(data) > LEAF_BYTES:
            middle = len(data) // 2
            left = self.reduced(data[:middle])
            return self.join(left, left if data[:middle] == data[middle:] else self.reduced(data[middle:]))
        known = self._leaves.get(data)
        if known is None:
            if len(self._leaves) >= REMEMBERED:
                self._leaves.clear()
            known = self._leaves[data] = self.merged(data)
        return known

    def encode(self, text: str) -> list[int]:
        """Ids of a text; each match of the split pattern is encoded on its own."""
        return list(chain.from_iterable(map(self._words.__getitem__, separable(text))))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a sequence of ids; halves are decoded and concatenated up the tree."""
        if len(ids) > 4096:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, kept by each Python worker."""
    return BytePairCodec(ranks(path))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its ids as a list; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(path).encode
        for batch in batches:
            ids = [encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def digests(docs: DataFrame, path: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes, so that encodings can be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "")
                written = " ".join(map(own.numbers.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _FIELDS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, _FIELDS)


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents with the vocabulary in ``tokenizers``."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), rank_file(tokenizers))
