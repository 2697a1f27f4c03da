"""Quality filter: an ordered list of threshold rules, learned from labelled documents.

Every measure is a built-in Spark expression over the whole text. The learner works on a bounded sample
of labelled rows; the rules that it finds are applied to all documents as one ``CASE WHEN`` expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows from which the rules are learned, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPACES = " \t\n\x0b\f\r"
MEASURES = ("symbols", "exclamations", "capitals", "repeated", "duplicate_lines", "word_length")


class Condition(NamedTuple):
    """``measure <= limit`` if ``below``, else ``measure > limit``."""

    measure: str
    below: bool
    limit: float


def measured(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """(doc_id, ``carried`` columns, counts and ratios) for each row of ``docs``; a null text has no words.

    ``n_repeat_words`` counts words in windows of three words that occur at least twice in their text.
    Windows are compared by 64-bit hashes within one text.
    """
    carried = carried or []
    plain = F.coalesce("text", F.lit(""))
    for space in SPACES[1:]:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    rows = docs.select(
        "doc_id",
        *carried,
        F.array_remove(F.split(plain, " "), "").alias("words"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit("!")).alias("n_exclamations"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    places = F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("place")))
    rows = rows.withColumn(
        "ordered",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(places)),
    )
    found = F.filter(
        "ordered",
        lambda w, i: (w["window"] == F.get("ordered", i - 1)["window"]) | (w["window"] == F.get("ordered", i + 1)["window"]),
    )
    rows = rows.withColumn("found", F.transform(found, lambda w: w["place"]))
    covered = F.array_distinct(
        F.concat("found", F.transform("found", lambda p: p + 1), F.transform("found", lambda p: p + 2))
    )
    rows = rows.select(
        "doc_id",
        *carried,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_exclamations",
        "n_capitals",
    )
    rows = rows.withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0).cast("long")))
    per_word = F.greatest("n_words", F.lit(1))
    return rows.select(
        "doc_id",
        *carried,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("n_symbols") / per_word).alias("symbols"),
        (F.col("n_exclamations") / per_word).alias("exclamations"),
        (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capitals"),
        (F.col("n_repeat_words") / per_word).alias("repeated"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_lines"),
        (F.col("word_chars") / per_word).alias("word_length"),
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and ``quality`` of at most ``rows`` labelled documents; unlabelled and null rows are left out."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality")
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    quality = F.broadcast(chosen)
    return measured(texts).join(quality, F.col("doc_id") == F.col("labelled")).select("quality", *MEASURES)


def _mask(x: np.ndarray, c: Condition) -> np.ndarray:
    column = x[:, MEASURES.index(c.measure)]
    return column <= c.limit if c.below else column > c.limit


def _covered(x: np.ndarray, rule: list[Condition]) -> np.ndarray:
    return np.logical_and.reduce([_mask(x, c) for c in rule], initial=True) & np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until the rule covers no good row."""
    rule: list[Condition] = []
    inside = np.ones(len(x), bool)
    while inside.any() and (inside & ~bad).any() and len(rule) < 4:
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for measure in range(len(MEASURES)):
            order = np.argsort(x[inside, measure], kind="stable")
            values, hits = x[inside, measure][order], bad[inside][order]
            cuts = np.flatnonzero(values[1:] > values[:-1])
            p, n = np.cumsum(hits)[cuts], np.cumsum(~hits)[cuts]
            for below, pp, nn in ((True, p, n), (False, p0 - p, n0 - n)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(pp > 0, pp * (np.log2(pp / (pp + nn)) - np.log2(p0 / (p0 + n0))), 0)
                if len(gains) and gains.max() > gain:
                    k = int(gains.argmax())
                    gain, limit = float(gains[k]), float((values[cuts[k]] + values[cuts[k] + 1]) / 2)
                    best = Condition(MEASURES[measure], below, limit)
        if best is None:
            break
        rule.append(best)
        inside &= _mask(x, best)
    return rule


def learn_rules(x: np.ndarray, quality: np.ndarray, min_precision: float = 0.95) -> list[list[Condition]]:
    """Rules for low quality, most useful first: grown on two thirds of the rows, pruned on the rest.

    A rule whose precision on the pruning rows is under ``min_precision`` ends the search, so good documents
    are kept where the labels say little. Without rows of both classes there are no rules.
    """
    bad = quality == 0
    rules: list[list[Condition]] = []
    third = np.arange(len(x)) % 3 == 2
    while (bad & ~third).any() and (~bad & ~third).any() and len(rules) < 16:
        rule = _grow(x[~third], bad[~third])
        scores = []
        for k in range(1, len(rule) + 1):
            hit = _covered(x[third], rule[:k])
            p, n = (hit & bad[third]).sum(), (hit & ~bad[third]).sum()
            scores.append(((p - n) / (p + n) if p + n else -1.0, -k, p / (p + n) if p + n else 0.0))
        if not scores or max(scores)[2] < min_precision:
            break
        rule = rule[: -max(scores)[1]]
        rules.append(rule)
        left = ~_covered(x, rule)
        x, bad, third = x[left], bad[left], third[left]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule rejects, as one conditional expression in the rules' order."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test = test & (F.col(c.measure) <= c.limit if c.below else F.col(c.measure) > c.limit)
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def _judged(docs: DataFrame, labels: DataFrame, sample_rows: int, carried: list[str]) -> DataFrame:
    rows = labelled_sample(docs, labels, sample_rows).collect()
    x = np.array([[r[m] for m in MEASURES] for r in rows], float).reshape(-1, len(MEASURES))
    rules = learn_rules(x, np.array([r["quality"] for r in rows]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured(docs, carried).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of them in repeated windows. A null or empty text
    fails it. Rows with the same id are judged each by its own text; a null id is judged like any other.
    """
    return _judged(docs, labels, sample_rows, []).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES
    )


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns, in one pass over the texts."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = _judged(docs.select("doc_id", "text", row), labels, sample_rows, ["_row"])
    # Spark would copy a filter on ``kept`` down through every step that computes it, and the copies would
    # multiply; a filter on generated rows stays where it is.
    good = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("_row"))).alias("good"))
    return good.where("good IS NOT NULL").select("good.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all documents, with rules learned from ``labels``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
