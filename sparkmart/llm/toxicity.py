"""Scores of how toxic texts are, learned with weak supervision.

1. Words and beginnings of words that labelled toxic texts hold more often than others form the entries of many voters.
   A voter is a lexicon of words or of beginnings, and votes if a text holds one of its entries. Two more voters
   look for shouting.
2. A generative model of the unseen true label explains the votes of all texts. It estimates how accurate each
   voter is, and treats voters that agree more than the label explains as one.
3. A linear classifier learns the model's posterior labels. It sees more than the voters do, and gives the score.

Labels of texts that are held out are never read, and language, source and id play no part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.shared import staged

#: Labelled texts that are learned from; if there are more, those with the smallest hashes of their ids.
LABELLED = 40_000
#: Words and beginnings that the classifier sees. Voters use those that make a text at least so many times likelier toxic.
ENTRIES = 2048
TELLING = 20.0
#: Bytes of the beginnings; 0 stands for the whole word.
LENGTHS = (0, 4, 5, 6)
#: Voters for each length. With two more there are 2**14 ways to vote at most.
LEXICONS = 3
VOTERS = LEXICONS * len(LENGTHS) + 2
#: Voters are one if their votes correlate this much among texts of equal label; at most so many become one.
CORRELATED = 0.2
TOGETHER = 6
_PLACES = 1 << 22

#: Lower-case letters for upper-case ones, and a blank for all else but the bytes of other scripts.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """The entry at each place of the hash table (-1: none), and the classifier's weights, the constant last."""

    entries: np.ndarray
    weights: np.ndarray


def held_out() -> Column:
    """Whether a document's label must not be learned from: one in five, by the crc32 of its id. Without an id: no."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _places(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words and their beginnings, as places in a hash table, and the text that each belongs to."""
    data = _LETTERS[texts.data]
    found = w.words(texts._replace(data=data))
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    hashes, owners = [found.hashes], [owner]
    long = [np.flatnonzero(found.ends - found.starts > n) for n in LENGTHS[1:]]
    starts = np.concatenate([found.starts[own] for own in long])
    ends = np.concatenate([found.starts[own] + n for own, n in zip(long, LENGTHS[1:], strict=True)])
    hashes.append(w.spans_hash(data, starts, ends))
    owners += [owner[own] for own in long]
    kind = np.repeat(np.arange(len(LENGTHS)), [len(owner), *map(len, long)])
    place = (np.concatenate(hashes) >> np.uint64(44)).astype(np.int64) * len(LENGTHS) + kind
    return place, np.concatenate(owners)


def _hits(texts: w.Texts, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and the entries that they hold, each pair once, in the order of the texts."""
    place, owner = _places(texts)
    entry = entries[place]
    known = np.flatnonzero(entry >= 0)
    pairs = np.unique(owner[known] * ENTRIES + entry[known])
    return pairs // ENTRIES, pairs % ENTRIES


def _votes(texts: w.Texts, hits: tuple[np.ndarray, np.ndarray], voter: np.ndarray) -> np.ndarray:
    """A bit for each voter, for each text."""
    owner, entry = hits
    votes = np.zeros(len(texts.bounds) - 1, np.int32)
    voting = voter[entry] >= 0
    np.bitwise_or.at(votes, owner[voting], 1 << voter[entry[voting]])
    data, sums = texts.data, np.zeros(len(texts.data) + 1, np.int32)

    def among(what: np.ndarray) -> np.ndarray:
        np.cumsum(what, out=sums[1 : len(what) + 1])
        sums[len(what) + 1 :] = sums[len(what)]
        return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]

    capital = among((data >= 65) & (data <= 90))
    small = among((data >= 97) & (data <= 122))
    marks = among((data[1:] == 33) & (data[:-1] == 33))
    return votes | (capital > small) << (VOTERS - 2) | (marks > 0) << (VOTERS - 1)


def entry_counts(labelled: DataFrame) -> DataFrame:
    """(place, toxic, clean): in how many texts of ``labelled`` (toxic, text) a word or beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _PLACES), np.int32)
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False) == 1
            for texts in w.chunks(batch.column(1)):
                place, owner = _places(texts)
                pairs = np.unique(owner * _PLACES + place)
                mine = toxic[texts.first + pairs // _PLACES]
                for k, own in enumerate((mine, ~mine)):
                    counts[k] += np.bincount(pairs[own] % _PLACES, minlength=_PLACES).astype(np.int32)
        some = np.flatnonzero(counts.any(axis=0))
        for own in np.array_split(some, len(some) // 100_000 + 1):
            columns = [pa.array(own), *(pa.array(c[own].astype(np.int64)) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["place", "toxic", "clean"])

    counted = labelled.select("toxic", "text").mapInArrow(run, "place long, toxic long, clean long")
    return counted.groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def chosen_entries(labelled: DataFrame) -> list:
    """The words and beginnings whose share among toxic texts differs most surely from that among others."""
    totals = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return []

    def odds(c: str) -> Column:
        return F.log((F.col(c) + 0.5) / (totals[c] - F.col(c) + 0.5))

    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    ratio = odds("toxic") - odds("clean")
    found = entry_counts(labelled).select("place", F.exp(ratio).alias("ratio"), F.abs(ratio / error).alias("surely"))
    return found.orderBy(F.col("surely").desc(), "place").limit(ENTRIES).collect()


def voters_of(entries: list) -> np.ndarray:
    """The voter of each entry, -1 for entries that don't tell enough."""
    voter = np.full(ENTRIES, -1, np.int32)
    for k, (place, ratio, _) in enumerate(entries):
        if ratio >= TELLING:
            kind, lexicon = place % len(LENGTHS), place // len(LENGTHS) % LEXICONS
            voter[k] = kind * LEXICONS + lexicon
    return voter


def correlated_voters(votes: np.ndarray, weights: np.ndarray) -> list[list[int]]:
    """Groups of voters that agree more than the label explains. ``weights``: texts of each label with these votes."""
    together = np.zeros((VOTERS, VOTERS))
    for own in weights:
        if own.sum() > 0:
            mean = own @ votes / own.sum()
            spread = (votes - mean).T * own @ (votes - mean) / own.sum()
            scale = np.sqrt(np.outer(np.diag(spread), np.diag(spread)))
            together = np.maximum(together, np.divide(spread, scale, out=np.zeros_like(spread), where=scale > 1e-9))
    groups = {k: [k] for k in range(VOTERS)}
    for pair in np.argsort(-together, axis=None):
        a, b = divmod(int(pair), VOTERS)
        if together[a, b] < CORRELATED:
            break
        if groups[a] is not groups[b] and len(groups[a]) + len(groups[b]) <= TOGETHER:
            groups[a] += groups[b]
            for k in groups[b]:
                groups[k] = groups[a]
    return list({id(g): g for g in groups.values()}.values())


def posterior_labels(patterns: np.ndarray, seen: np.ndarray, labelled: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that texts with each pattern of votes are toxic, by expectation maximisation.

    ``seen``: texts with each pattern. ``labelled``: those known to be clean and toxic, in two rows, which anchor the
    two classes. All other texts together weigh no more than these.
    """
    votes = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)
    share = min(1.0, labelled.sum() / max(seen.sum(), 1))
    groups = correlated_voters(votes, labelled.astype(float))
    cells = [votes[:, g].astype(int) @ (1 << np.arange(len(g))) for g in groups]
    weights = labelled.astype(float)
    for _ in range(rounds):
        belief = np.log(weights.sum(axis=1) + 1)[:, None] + np.zeros((2, len(patterns)))
        for group, cell in zip(groups, cells, strict=True):
            for k in range(2):
                counts = np.bincount(cell, weights[k], 1 << len(group)) + 0.5 / (1 << len(group))
                belief[k] += np.log(counts / counts.sum())[cell]
        toxic = 1 / (1 + np.exp(np.clip(belief[0] - belief[1], -50, 50)))
        weights = labelled + share * seen * np.stack([1 - toxic, toxic])
    return toxic


def linear_weights(bits: np.ndarray, labels: np.ndarray, steps: int = 300, least: float = 2e-4) -> np.ndarray:
    """Weights of a logistic regression on rows of packed bits with probabilities as labels.

    An entry only gets a weight if its slope exceeds ``least``; else the many weak entries of a long text would add up.
    """
    weights = np.zeros(ENTRIES + 1)
    weights[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    rows, entry = [], []
    for first in range(0, len(bits), 4096):
        own = np.nonzero(np.unpackbits(bits[first : first + 4096], axis=1))
        rows.append(own[0] + first)
        entry.append(own[1].astype(np.int32))
    rows, entry = np.concatenate(rows), np.concatenate(entry)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights[entry], len(bits)) + weights[-1]
        wrong = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels
        slope = np.append(np.bincount(entry, wrong[rows], ENTRIES), wrong.sum()) / len(bits)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        pace = 0.05 / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - pace[:-1] * least, 0)
    return weights


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """Learn from ``docs`` (doc_id, text) and the ``labels`` (doc_id, toxic) of documents that aren't held out.

    Labels other than 0 and 1 are left out; a document with both is toxic. At most ``labelled`` labels are used.
    Votes are counted over all documents.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = usable.groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").alias("toxic"))
    known = staged(known.orderBy(F.xxhash64("of"), "of").limit(labelled), "labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("of")).select("toxic", "text")
    texts = staged(texts, "labelled-texts")
    chosen = chosen_entries(texts)
    entries = np.full(_PLACES, -1, np.int16)
    entries[[e.place for e in chosen]] = np.arange(len(chosen))
    if not chosen:
        rate = texts.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return Model(entries, np.append(np.zeros(ENTRIES), 50.0 if rate > 0 else -50.0))
    voter = voters_of(chosen)
    table = spark.sparkContext.broadcast(entries)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << VOTERS, np.int64)
        for batch in batches:
            for part in w.chunks(batch.column(0)):
                counts += np.bincount(_votes(part, _hits(part, table.value), voter), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["votes", "n"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.chunks(batch.column(1)):
                hits = _hits(part, table.value)
                held = np.zeros((part.last - part.first, ENTRIES), bool)
                held[hits] = True
                bits = pa.array([row.tobytes() for row in np.packbits(held, axis=1)], pa.binary())
                toxic = batch.column(0).slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([toxic, pa.array(_votes(part, hits, voter).astype(np.int64)), bits], ["toxic", "votes", "bits"])

    seen = docs.select("text").mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    sample = texts.mapInArrow(describe, "toxic int, votes long, bits binary").toPandas()
    patterns, place = np.unique(np.concatenate([seen["votes"], sample["votes"]]), return_inverse=True)
    counts = np.bincount(place[: len(seen)], seen["n"], len(patterns))
    own = place[len(seen) :]
    sure = np.stack([np.bincount(own[sample["toxic"] == k], minlength=len(patterns)) for k in (0, 1)])
    toxic = posterior_labels(patterns, counts, sure)
    bits = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), ENTRIES // 8)
    return Model(entries, linear_weights(bits, toxic[own]))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): held_out, score from 0 to 1, and predicted, 1 if it is 0.5 or more.

    A null text counts as empty, and an empty text gets the score of a text without known words. Whole texts count.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, weights = known.value
        for batch in batches:
            for part in w.chunks(batch.column(2)):
                owner, entry = _hits(part, entries)
                total = np.bincount(owner, weights[entry], part.last - part.first) + weights[-1]
                score = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
                rows = [batch.column(k).slice(part.first, part.last - part.first) for k in (0, 1)]
                columns = [*rows, pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels of those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scores(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
