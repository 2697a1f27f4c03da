"""Remove passages that repeat across documents, found as near-equal paragraphs and as runs of equal sentences.

A paragraph is a line. MinHash bands bring paragraphs with similar word shingles together, the exact Jaccard
similarity decides, and connected components of the links say which paragraphs stand for the same passage.
A passage may also lie inside a longer paragraph; it is then found by its sentences, as a run of sentences
that another document has too. Long sentences are cut at words that their neighbours single out, so parts of them
match wherever a passage begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import words as w
from sparkmart.llm.links import block_pairs, in_blocks, overlaps, smallest_reachable
from sparkmart.llm.shared import by_group, staged
from sparkmart.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: With 10 bands of 3 values a pair at the threshold is missed once in 1,300 times.
BANDS = 10
BAND_ROWS = 3
#: Shortest paragraph, sentence and run of sentences that are compared, in words.
PARAGRAPH_WORDS = 20
SENTENCE_WORDS = 6
RUN_WORDS = 25
#: Sentences with more words are cut where a word has the smallest hash of all words less than this far away.
LONG_SENTENCE = 18
CUT_REACH = SENTENCE_WORDS
#: Bytes of other text that a run may span; they are part of the passage only if they repeat too.
RUN_GAP = 80
#: Two bytes between words hold nothing but blanks.
BLANKS = 2
BLOCK = 512
_STOPS = np.zeros(256, bool)
_STOPS[list(b".?")] = True
_UNITS = "doc_id long, version long, start long, end long, n_words long, words long, bands array<long>"


def _version() -> Column:
    """Tells the texts of rows that repeat an id apart."""
    return F.xxhash64("text").alias("version")


def _cuts(found: w.Words) -> np.ndarray:
    """Words of long sentences with the smallest hash in their surroundings; the same words give the same cuts."""
    n, reach = len(found.hashes), CUT_REACH - 1
    padded = np.full(n + 2 * reach, ~np.uint64(0))
    padded[reach : reach + n] = found.hashes
    least = np.ones(n, bool)
    for k in range(1, reach + 1):
        # Of equal words in reach of each other, only the first cuts.
        least &= (found.hashes < padded[reach - k : reach - k + n]) & (found.hashes <= padded[reach + k : reach + k + n])
    return np.flatnonzero(least & np.repeat(np.diff(found.bounds) > LONG_SENTENCE, np.diff(found.bounds)))


def _units(texts: w.Texts, stops: np.ndarray, least: int) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """Words counted between stops, the units with enough of them, and the text that each lies in."""
    found = w.words(texts, stops)
    if least == SENTENCE_WORDS:
        found = found._replace(bounds=np.union1d(found.bounds, _cuts(found)))
    chosen = np.flatnonzero(np.diff(found.bounds) >= least)
    return found, chosen, np.searchsorted(texts.bounds, found.starts[found.bounds[chosen]], side="right") - 1


def _gaps(found: w.Words, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units followed by a short gap with words, the words in it, and a hash of the gap with both its neighbours."""
    near = (owner[1:] == owner[:-1]) & (first[1:] > last[:-1]) & (found.starts[first[1:]] - found.ends[last[:-1] - 1] <= RUN_GAP)
    at = np.flatnonzero(near)
    if not len(at):
        return at, at, at
    around = w.sequence_hash(found.hashes, np.column_stack([first[at], last[at + 1]]).ravel())[::2]
    return at, first[at + 1] - last[at], around.view(np.int64)


def units(docs: DataFrame) -> DataFrame:
    """Paragraphs, with their band keys, and sentences, without: where each lies and a hash of its words.

    The shorter sentences between two others are a unit as well. Its hash covers its neighbours, so it
    repeats only where they do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for texts in w.chunks(batch.column(1)):
                data = texts.data
                lines = np.union1d(np.flatnonzero(data == 10) + 1, texts.bounds)
                ended = np.flatnonzero(_STOPS[data[:-1]] & (data[1:] == 32)) + 2 if len(data) else np.zeros(0, int)
                for stops, least in ((lines, PARAGRAPH_WORDS), (np.union1d(lines, ended), SENTENCE_WORDS)):
                    found, chosen, owner = _units(texts, stops, least)
                    if not len(chosen):
                        continue
                    first, last = found.bounds[chosen], found.bounds[chosen + 1]
                    columns = [
                        ids[texts.first + owner],
                        versions[texts.first + owner],
                        found.starts[first] - texts.bounds[owner],
                        found.ends[last - 1] - texts.bounds[owner],
                        last - first,
                        w.sequence_hash(found.hashes, found.bounds)[chosen].view(np.int64),
                    ]
                    if least == PARAGRAPH_WORDS:
                        runs, bounds = w.shingles(found.hashes, found.bounds, SHINGLE_WORDS)
                        keys = w.band_keys(w.signatures(runs, bounds, BANDS * BAND_ROWS), BANDS)[chosen]
                        bands = w.long_lists(keys.ravel(), np.arange(0, keys.size + 1, BANDS))
                    else:
                        at, n_words, around = _gaps(found, first, last, owner)
                        begin, row = texts.bounds[owner[at]], texts.first + owner[at]
                        gaps = [ids[row], versions[row], found.ends[last[at] - 1] - begin, found.starts[first[at + 1]] - begin]
                        columns = [np.concatenate(c) for c in zip(columns, [*gaps, n_words, around], strict=True)]
                        bands = pa.nulls(len(columns[0]), pa.list_(pa.int64()))
                    arrays = [pa.array(c.astype(np.int64, copy=False)) for c in columns]
                    yield pa.RecordBatch.from_arrays([*arrays, bands], [f.split()[0] for f in _UNITS.split(", ")])

    rows = docs.select("doc_id", "text", _version()).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(run, _UNITS)


def _verify(group: pa.Table) -> pa.Table | None:
    """Paragraphs of a pair of blocks that are similar to another one, with the smallest that links reach."""
    nodes, place = np.unique(group["node"].to_numpy(), return_index=True)
    runs, owners = [], []
    for texts in w.chunks(group["passage"].combine_chunks().take(pa.array(place))):
        found = w.words(texts)
        own, bounds = w.shingles(found.hashes, found.bounds, SHINGLE_WORDS)
        runs.append(own)
        owners.append(np.repeat(np.arange(texts.first, texts.last), np.diff(bounds)))
    shared = overlaps(np.concatenate(runs), np.concatenate(owners), len(nodes))
    sizes = np.diag(shared)
    linked = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    some = linked.any(axis=1)
    if not some.any():
        return None
    return pa.table({"a": pa.array(nodes[some]), "b": pa.array(nodes[smallest_reachable(linked)][some])})


def _passages(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted byte ranges out of each text."""
    for batch in texts:
        wanted = batch.column(1).to_pylist()
        rows = [
            (r["node"], text.as_py().encode()[r["start"] : r["end"]].decode())
            for text, ranges in zip(batch.column(0), wanted, strict=True)
            for r in ranges
        ]
        nodes, passages = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(passages, pa.string())], ["node", "passage"])


def similar_paragraphs(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """(node, component) of distinct paragraph texts, by hash, that are similar to another one."""
    banded = paragraphs.select(F.col("words").alias("node"), F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").select("band", "b")
    groups = connected_components(banded.join(met, "band").where("node != b").select(F.col("node").alias("a"), "b"))
    where = paragraphs.groupBy("words").agg(F.min(F.struct("doc_id", "version", "start", "end")).alias("at"))
    wanted = where.join(groups, F.col("words") == F.col("node")).select("at.*", "node")
    lists = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("node", "start", "end")).alias("ranges"))
    texts = docs.select("doc_id", "text", _version()).where("text IS NOT NULL").join(lists, ["doc_id", "version"])
    passages = texts.select("text", "ranges").mapInArrow(_passages, "node long, passage string")
    paired = block_pairs(in_blocks(groups, BLOCK).join(passages, "node"))
    return connected_components(by_group(paired, ["component", "low", "high"], _verify, "a long, b long"))


def _merged(group: pa.Table) -> pa.Table | None:
    """Join what touches within one document, and leave out runs that are too short.

    The words of a run are counted across short gaps, but text that does not repeat is in none of its passages.
    """
    rows = sorted(zip(*(group[c].to_pylist() for c in ("removed", "start", "end", "n_words", "first_doc_id")), strict=True))
    runs: list[list[list]] = []
    for removed, start, end, n_words, first in rows:
        last = runs[-1][-1] if runs else None
        if last is None or last[0] != removed or start > last[2] + RUN_GAP:
            runs.append([[removed, start, end, n_words, first]])
        elif start > last[2] + BLANKS:
            runs[-1].append([removed, start, end, n_words, first])
        else:
            last[3] = max(last[3] + (n_words if start >= last[2] else 0), n_words)
            last[2], last[4] = max(last[2], end), min(last[4], first)
    out = [passage for run in runs if sum(p[3] for p in run) >= RUN_WORDS for passage in run]
    if not out:
        return None
    removed, start, end, n_words, first = zip(*out, strict=True)
    doc, version = ([group[c][0].as_py()] * len(out) for c in ("doc_id", "version"))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
    columns = (doc, version, start, end, removed, first, n_words)
    names = ("doc_id", "version", "start", "end", "removed", "first_doc_id", "n_words")
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of a document that other documents have too; documents without any have no row.

    ``start`` and ``end`` are byte offsets in the UTF-8 text, ``first_doc_id`` is the smallest id that has the
    passage, and ``removed`` is false there and true elsewhere. Paragraphs are the same passage if links of
    similarity 0.8 or more, over five-word shingles, connect them. Null texts and null ids have no passages.
    Rows that repeat an id count as one document, so what only they share is no repeat; ``version``, a hash of
    the text, says which of their texts a passage lies in.
    """
    found = staged(units(docs), "units")
    paragraphs = found.where("bands IS NOT NULL")
    exact = found.drop("bands")
    again = exact.groupBy("words").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    equal = exact.join(staged(again.where("first_doc_id < last").drop("last"), "repeated-units"), "words")
    near = paragraphs.drop("bands").join(staged(similar_paragraphs(docs, paragraphs), "similar"), F.col("words") == F.col("node"))
    firsts = near.groupBy("component").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    similar = near.join(firsts.where("first_doc_id < last"), "component")
    columns = ["doc_id", "version", "start", "end", "n_words", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed")]
    rows = equal.select(*columns).union(similar.select(*columns))
    schema = "doc_id long, version long, start long, end long, removed boolean, first_doc_id long, n_words long"
    return by_group(rows, ["doc_id", "version"], _merged, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has too; all other columns stay."""
    schema = docs.schema
    place = schema.fieldNames().index("text")
    spans = repeated_passages(docs).where("removed").groupBy("doc_id", "version")
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    # One struct holds the row's own columns, and a longer name than any of them the spans, so nothing clashes.
    name = "_".join(["spans", *schema.fieldNames()])
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in schema.fieldNames())).alias("row"), docs["doc_id"], _version())
    joined = whole.join(spans, ["doc_id", "version"], "left").select("row.*", F.col("spans").alias(name))

    def cut(text: str, ranges: list[dict]) -> str:
        data, parts, done = text.encode(), [], 0
        for r in ranges:
            parts.append(data[done : max(done, r["start"])])
            done = max(done, r["end"])
        return b"".join([*parts, data[done:]]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(batch.num_columns - 1).to_pylist()
            texts = [t if not r or t is None else cut(t, r) for t, r in zip(batch.column(place).to_pylist(), ranges, strict=True)]
            out = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield out.select(list(range(len(schema))))

    return joined.mapInArrow(run, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
