"""Group spelling variants of words: pairs that differ by one inserted, deleted or replaced character.

All words form two tries, one read forward and one read backward. A word with one character skipped is a node of
the first and a node of the second; so is a place between two characters. Both tries' nodes have numbers, so words that
are near meet at an equal pair of two numbers, and words that are not near never do. A pair of nodes has at most as
many words as there are letters, so no group grows with the data.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.shared import staged

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word is a variant of a near one that occurs at least so many times as often.
RATIO = 2
#: Characters of a text that are split into words at a time, and distinct words that a task holds.
PART = 1 << 20
HELD = 1 << 17
#: Most sections of a trie. Each is numbered by one task, in constant memory.
SECTIONS = 1024
_SECTION_NODES = 1 << 44


def _parts(text: str) -> Iterator[str]:
    """The text, lower-cased from A to Z, in parts that end between words."""
    text = text.encode().lower().decode()
    start = 0
    while start < len(text):
        end = start + PART
        while end < len(text) and LETTERS.match(text, end):
            end += 1
        yield text[start:end]
        start = end


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): runs of letters in ``texts`` (text) and their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for part in _parts(text.as_py() or ""):
                    seen.update(LETTERS.findall(part))
                if len(seen) > HELD:
                    yield out()
                    seen.clear()
        yield out()

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def numbered_nodes(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the numbers of the trie nodes from the root to the end of ``key``.

    Equal beginnings have equal numbers. The trie is cut into sections at some of its keys. A node that two sections
    share is a beginning of the key between them, so such nodes are numbered beforehand.
    """
    count = rows.count()
    wanted = min(SECTIONS, count // 10_000) * 16
    sample = rows.select(key).orderBy(F.xxhash64(key)).limit(wanted).collect() if wanted else []
    borders = sorted({r[0] for r in sample})[::16]
    shared = {node: i for i, node in enumerate(dict.fromkeys(b[:k] for b in ["", *borders] for k in range(len(b) + 1)))}

    def section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [bisect_right(borders, k) for k in batch.column(key).to_pylist()]
            yield batch.append_column("section", pa.array(places, pa.int32()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last, nodes, used = None, "", [0], 0
        for batch in batches:
            found = []
            for part, word in zip(batch.column("section").to_pylist(), batch.column(key).to_pylist(), strict=True):
                if part != own:
                    own, last, nodes, used = part, "", [0], (part + 1) * _SECTION_NODES
                same = 0
                for a, b in zip(last, word):
                    if a != b:
                        break
                    same += 1
                nodes = nodes[: same + 1]
                for k in range(same + 1, len(word) + 1):
                    node = shared.get(word[:k])
                    if node is None:
                        node = used = used + 1
                    nodes.append(node)
                found.append(nodes)
                last = word
            yield batch.drop_columns(["section"]).append_column(name, pa.array(found, pa.list_(pa.int64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = rows.mapInArrow(section, f"{fields}, section int").repartition("section").sortWithinPartitions("section", key)
    return placed.mapInArrow(number, f"{fields}, `{name}` array<long>")


def _best(members: Column) -> Column:
    """The number of members, and the one with most occurrences, the smallest word among equals."""
    return F.struct(F.size(members).alias("near"), F.array_min(F.transform(members, lambda m: F.struct((-m["n"]).alias("less"), m["word"].alias("word")))).alias("best"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for each of ``words`` (word, n) with near words their number, and the most frequent one."""
    forward = numbered_nodes(words.select("word", "n"), "word", "before")
    both = numbered_nodes(forward.withColumn("backward", F.reverse("word")), "backward", "after")
    # Numbers of the nodes left and right of a place or a skipped character, the latter's letter, and the one before.
    places = """
        concat(
            transform(sequence(0, length(word)), i -> struct(
                before[i] as left, after[length(word) - i] as right, '' as letter, substring(word, i, int(i > 0)) as previous)),
            transform(sequence(1, length(word)), i -> struct(
                before[i - 1] as left, after[length(word) - i] as right,
                substring(word, i, 1) as letter, substring(word, i - 1, int(i > 1)) as previous)))
    """
    met = both.select("word", "n", F.inline(F.expr(places)))
    groups = met.groupBy("left", "right").agg(F.collect_list(F.struct("word", "n", "letter", "previous")).alias("members"))
    groups = groups.where(F.size("members") > 1).select("members", F.explode("members").alias("own"))

    def linked(other: Column) -> Column:
        # In a run of one letter, skipping any of them gives the same word; only the first of the run counts.
        skipped = F.concat(other["letter"], F.col("own.letter"))
        replaced = (other["letter"] != "") & (F.col("own.letter") != "")
        return (other["letter"] != F.col("own.letter")) & (replaced | (skipped != F.col("own.previous")))

    found = groups.select("own.word", _best(F.filter("members", linked)).alias("found")).where("found.near > 0")
    return found.groupBy("word").agg(F.sum("found.near").alias("n_near"), F.min("found.best").alias("best"))


def final_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the word that is reached by following forms to the last.

    Each round doubles the steps that are taken at once. A form occurs at least twice as often as its word, so
    there are few steps.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("passed"), F.col("root").alias("beyond"))
        after = roots.join(further, F.col("root") == F.col("passed"), "left")
        after = staged(after.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "forms")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        roots = after.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word of ``docs`` (text): word, form, root, n, n_near and form_n.

    Words are runs of Latin letters of at least ``least_length`` characters that occur at least ``least_count`` times;
    A to Z count as lower-case. ``n_near`` is the number of words one edit away. ``form`` is the most frequent of these
    if it occurs twice as often as the word, else null; equal ones are decided by the smallest. ``root`` follows forms
    to the last. Null and empty texts have no words, and rows that repeat count again. Long texts are read in parts.
    """
    counted = word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = staged(counted, "spelled-words")
    near = near_words(words).withColumnRenamed("word", "of")
    form_n = -F.col("best.less")
    is_form = form_n >= RATIO * F.col("n")
    joined = words.join(near, F.col("word") == F.col("of"), "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, form_n).alias("form_n"),
    )
    joined = staged(joined, "near-words")
    roots = final_forms(joined.where("form IS NOT NULL")).withColumnRenamed("word", "of")
    return joined.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
