"""Phrases of two or three words that occur together more often than their parts suggest.

Texts are indexed in shards of bounded size. A shard's index is the Burrows-Wheeler transform of its word ids.
Each phrase is an interval of the sorted suffixes; one step to the left over the transform gives the intervals of
all phrases that are a word longer. Spark adds up the counts of the shards.

A phrase is frequent only if its parts are. So words are counted first, then pairs of frequent words, then
triples of frequent pairs. What is frequent is passed on as a bit table of fixed size: a bit set by chance costs
time, but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.shared import staged

LEAST = 10
TOP = 2000
#: A phrase is dropped if a longer one holds it and has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
#: Words of a shard, and bytes of text that are split into words at a time.
SHARD_WORDS = 1 << 20
PART_BYTES = 1 << 20
#: Bits of the tables of frequent words (4 MB) and pairs (16 MB), and of the blocks that they are built in.
WORD_BITS, PAIR_BITS, BLOCK_BITS = 25, 27, 18

#: Lower-case letters for upper-case ones, a blank for a tab, and a line end for all that separates pieces.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[0x09] = 0x20
_FOLDED[list(b".,;:!?\x0b\x0c\x0d")] = _END = 0x0A


def _parts(texts: w.Texts) -> Iterator[tuple[w.Texts, bool]]:
    """``texts``, or a long text in parts that end between words, and whether a part continues the one before."""
    data, start = texts.data, 0
    if texts.last - texts.first > 1 or len(data) <= PART_BYTES:
        yield texts._replace(data=_FOLDED[data]), False
        return
    while start < len(data):
        end = min(start + PART_BYTES, len(data))
        while end < len(data) and _FOLDED[data[end]] not in (0x20, _END):
            end += 1
        yield w.Texts(texts.first, texts.last, _FOLDED[data[start:end]], np.array([0, end - start])), start > 0
        start = end


def _read(batch: pa.RecordBatch) -> Iterator[tuple[w.Texts, w.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the texts of a batch (lang, text), their words, and for each word its text, its id, and whether a piece starts.

    The same word of two languages has two ids.
    """
    marks = [w.spans_hash(t.data, t.bounds[:-1], t.bounds[1:]) for t in w.chunks(batch.column(0))]
    # Mixed once more than words, so that "de" in English and "en" in German differ.
    marks = w.mix(np.concatenate([*marks, np.zeros(0, np.uint64)]))
    ended = True
    for texts in w.chunks(batch.column(1), PART_BYTES):
        for part, continued in _parts(texts):
            found = w.words(part)
            owner = np.repeat(np.arange(part.first, part.last), np.diff(found.bounds))
            ends = np.cumsum(part.data == _END, dtype=np.int32)
            passed = ends[found.starts]
            fresh = np.ones(len(owner), bool)
            fresh[1:] = (passed[1:] != passed[:-1]) | (owner[1:] != owner[:-1])
            if len(owner):
                fresh[0] = not continued or ended or passed[0] > 0
                ended = bool(ends[-1] > passed[-1])
            elif len(ends):
                ended = ended or bool(ends[-1])
            yield part, found, owner, w.mix(found.hashes ^ marks[owner]).view(np.int64), fresh


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, id, word, n) for ``texts`` (lang, text); rows without a word have the number of all words."""
    fields = ["lang", "id", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found, owner, ids, _ in _read(batch):
                kinds, first, counts = np.unique(ids, return_index=True, return_counts=True)
                data = part.data.tobytes()
                spans = zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)
                named = pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string())
                langs = batch.column(0).take(pa.array(owner[first]))
                yield pa.RecordBatch.from_arrays([langs, pa.array(kinds), named, pa.array(counts)], fields)
                langs = batch.column(0).slice(part.first, part.last - part.first)
                none = [pa.nulls(len(langs), kind) for kind in (pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays([langs, *none, pa.array(np.diff(found.bounds))], fields)

    counted = texts.mapInArrow(run, "lang string, id long, word string, n long")
    return counted.groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """A table of 2**bits bits with the bit of each ``key`` set. Spark builds it in blocks, so its size is all that is collected."""
    place = F.shiftrightunsigned("key", 64 - bits)
    blocks = keys.select(F.shiftright(place, BLOCK_BITS).alias("block"), (place % (1 << BLOCK_BITS)).alias("bit")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bit = (c.to_numpy() for c in batch.columns)
            for own in np.unique(block).tolist():
                tables.setdefault(own, np.zeros(1 << BLOCK_BITS, bool))[bit[block == own]] = True
        packed = [np.packbits(t).tobytes() for t in tables.values()]
        yield pa.RecordBatch.from_arrays([pa.array(tables, pa.int64()), pa.array(packed, pa.binary())], ["block", "bits"])

    table = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for row in blocks.repartition("block").mapInArrow(run, "block long, bits binary").collect():
        table[row.block * size : (row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return table


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = (8 * len(table)).bit_length() - 1
    place = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return w.mix(first.view(np.uint64) * np.uint64(w.BASE) + second.view(np.uint64)).view(np.int64)


def phrase_intervals(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each phrase of ``depth`` symbols, and how often the phrase occurs.

    ``symbols`` are numbers below 2**(63 // depth). A 0 separates pieces; no phrase holds it, and one stands at both ends.
    """
    n = len(symbols)
    bits = 63 // depth
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = key << bits | padded[k : k + n]
    # Steps to the left only need suffixes in the order of their first symbols, as many as a phrase has.
    suffixes = np.argsort(key, kind="stable")
    transform = symbols[suffixes - 1]
    # The k-th suffix that starts with a symbol is followed by the k-th suffix that has this symbol before it.
    follower = np.argsort(transform, kind="stable")
    first = symbols[suffixes]
    changed = np.concatenate([[True], first[1:] != first[:-1]])
    interval, whole = np.cumsum(changed), first > 0
    for _ in range(depth - 1):
        after, whole = interval[follower], whole[follower] & (first > 0)
        interval = np.cumsum(changed | np.concatenate([[True], after[1:] != after[:-1]]))
    places = np.flatnonzero(whole)
    starts = np.flatnonzero(np.concatenate([[len(places) > 0], np.diff(interval[places]) > 0]))
    return suffixes[places[starts]], np.diff(np.append(starts, len(places)))


def _shard_counts(ids: np.ndarray, fresh: np.ndarray, depth: int) -> pa.RecordBatch:
    kinds, dense = np.unique(ids, return_inverse=True)
    fresh = fresh.copy()
    fresh[:1] = True
    symbols = np.zeros(len(ids) + int(fresh.sum()) + 1, np.int64)
    symbols[np.arange(len(ids)) + np.cumsum(fresh)] = dense + 1
    places, counts = phrase_intervals(symbols, depth)
    columns = [pa.array(kinds[symbols[places + k] - 1]) for k in range(depth)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*(f"w{k + 1}" for k in range(depth)), "n"])


def _only(ids: np.ndarray, fresh: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that are ``kept``; what is left out separates pieces."""
    place = np.flatnonzero(kept)
    fresh = fresh[place] | np.concatenate([[True], np.diff(place) > 1])[: len(place)]
    return ids[place], fresh


def phrase_counts(texts: DataFrame, depth: int, choose: Callable) -> DataFrame:
    """(w1, ..., n): word ids of all phrases of ``depth`` words in ``texts`` (lang, text), and their occurrences.

    ``choose`` gets word ids and whether each starts a piece, and returns those that are worth counting.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, _, _, ids, fresh in _read(batch):
                held.append((ids, fresh))
                size += len(ids)
                if size >= SHARD_WORDS:
                    ids, fresh = map(np.concatenate, zip(*held, strict=True))
                    yield _shard_counts(*choose(ids, fresh), depth)
                    # Too few words for a phrase of their own, they start those that cross into the next shard.
                    held = [(ids[1 - depth :], fresh[1 - depth :])]
                    size = depth - 1
        if held:
            yield _shard_counts(*choose(*map(np.concatenate, zip(*held, strict=True))), depth)

    names = [f"w{k + 1}" for k in range(depth)]
    counted = texts.mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    exact = [F.col(c).cast("decimal(18,0)") for c in (a, a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact[0] * exact[1]), exact[2] * exact[3])


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n and score.

    Upper-case letters A to Z count as lower-case ones; ``.,;:!?`` and line ends separate pieces, and no phrase crosses them.
    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do of the cut that scores lowest,
    ``n`` the number of all words. The score is a million times a * a / (l * r). Phrases with fewer than
    ``least`` occurrences are left out, and so are those that a longer phrase mostly covers. Equal scores are
    ordered by ``a``, then by phrase. A null text has no words, and a null language is called ``und``. Rows
    that repeat count as often as they occur. Long texts are read in parts; no table and no text is too small.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").where("text IS NOT NULL")
    counted = staged(word_counts(texts), "words")
    totals = counted.where("id IS NULL").select(F.col("lang").alias("of"), F.col("n").alias("total"))
    frequent = counted.where(F.col("id").isNotNull() & (F.col("n") >= least))
    known = spark.sparkContext.broadcast(bit_table(frequent.select(F.col("id").alias("key")), WORD_BITS))

    def of_words(ids: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _only(ids, fresh, _holds(known.value, ids))

    def word(k: int, *more: str) -> DataFrame:
        return frequent.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"), *more)

    pairs = staged(phrase_counts(texts, 2, of_words).where(F.col("n") >= least), "pairs")
    named = staged(pairs.join(word(1, "lang"), "w1").join(word(2), "w2"), "named-pairs")
    keys = pairs.select("w1", "w2").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(_pair_keys(*(c.to_numpy() for c in b.columns)))], ["key"]) for b in batches
        ),
        "key long",
    )
    joined = spark.sparkContext.broadcast(bit_table(keys, PAIR_BITS))

    def of_pairs(ids: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, fresh = of_words(ids, fresh)
        if len(ids) < 3:
            return ids[:0], fresh[:0]
        pair = ~fresh[1:] & _holds(joined.value, _pair_keys(ids[:-1], ids[1:]))
        starts = np.concatenate([pair[:-1] & pair[1:], [False, False]])
        kept = starts.copy()
        kept[1:] |= starts[:-1]
        kept[2:] |= starts[:-2]
        return _only(ids, np.concatenate([[True], ~pair]), kept)

    triples = staged(phrase_counts(texts, 3, of_pairs).where(F.col("n") >= least), "triples")

    covers = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n"))
    covers = covers.groupBy("w1", "w2").agg(F.max("n").alias("covered"))
    of_two = named.join(covers, ["w1", "w2"], "left").where(
        F.col("covered").isNull() | (F.col("covered") * 100 < F.col("n") * COVERED_PERCENT)
    )
    two = of_two.select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
        F.struct(_score("n", "n1", "n2").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut"),
    )
    first = named.select("w1", "w2", "lang", "word1", "word2", "n1", F.col("n").alias("n12"))
    last = named.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("n2").alias("n3"), F.col("n").alias("n23"))
    of_three = triples.join(first, ["w1", "w2"]).join(last, ["w2", "w3"])
    cuts = [
        F.struct(_score("n", a, b).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r"))
        for k, a, b in ((1, "n1", "n23"), (2, "n12", "n3"))
    ]
    three = of_three.select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"), F.least(*cuts).alias("cut")
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
