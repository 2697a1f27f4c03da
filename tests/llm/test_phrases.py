"""Phrases against a plain count of every phrase. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sparkmart.llm import phrases


def plain_collocations(rows, least, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) from counts of every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        covered = Counter()
        for phrase, n in f.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    covered[part] = max(covered[part], n)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and 100 * covered[phrase] >= 50 * a):
                score, _, left, right = min(
                    (1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))
                )
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = ["new", "York", "city", "the", "café", "a", "b-c", "ÀB", " ", "x" * 300, *map(str, range(30))]
    signs = [" ", " ", " ", " ", "\t", "  ", ", ", "\n", ". ", "\x0b", "?"]
    texts = ["".join(rng.choice(words[: rng.choice((4, 40))]) + rng.choice(signs) for _ in range(rng.randint(0, 80))) for _ in range(n)]
    rows = [(rng.choice(["en", "en", "en", "de", None]), t) for t in texts]
    return [*rows, *rows[:5], ("en", None), ("en", ""), ("fr", " .,\n"), (None, "New York")]


def test_collocations_equal_plain_counts(spark):
    rows = made_up_rows(1, 300)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", phrases.F.lit("clash")).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, 4).collect())) == plain_collocations(rows, 4)


def test_words_that_are_names_of_languages(spark):
    rows = [("en", "casa de campo, en de"), ("de", "casa en campo, de en"), ("und", "en und de"), (None, "de und en")] * 6
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, 4).collect())) == plain_collocations(rows, 4)


def test_parts_of_a_long_text_lose_no_word_and_no_piece():
    rows = made_up_rows(2, 60)
    text = " ".join(t or "" for _, t in rows) * 3
    batch = phrases.pa.RecordBatch.from_arrays([phrases.pa.array(["en"]), phrases.pa.array([text])], ["lang", "text"])
    words, pieces = {}, []
    before = phrases.PART_BYTES
    try:
        phrases.PART_BYTES = 64
        for part, found, _, ids, fresh in phrases._read(batch):
            data = part.data.tobytes()
            for i, start, end, new in zip(ids, found.starts, found.ends, fresh, strict=True):
                words[i] = data[start:end].decode()
                pieces += [[]] if new else []
                pieces[-1].append(words[i])
    finally:
        phrases.PART_BYTES = before
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    expected = [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", folded)]
    assert pieces == [p for p in expected if p]


def test_intervals_equal_counted_phrases():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 5, 400)
    symbols[[0, -1]] = 0
    for depth in (1, 2, 3):
        plain = Counter(tuple(symbols[k : k + depth].tolist()) for k in range(len(symbols) - depth + 1))
        plain = {p: n for p, n in plain.items() if 0 not in p}
        places, counts = phrases.phrase_intervals(symbols, depth)
        assert {tuple(symbols[p : p + depth].tolist()): n for p, n in zip(places.tolist(), counts.tolist(), strict=True)} == plain


def test_small_shards_give_the_same_counts(spark, monkeypatch):
    rows = [(lang or "und", text) for lang, text in made_up_rows(4, 80) if text is not None]
    texts = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    keep = lambda ids, fresh: (ids, fresh)
    whole = sorted(map(tuple, phrases.phrase_counts(texts, 3, keep).collect()))
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
    assert sorted(map(tuple, phrases.phrase_counts(texts, 3, keep).collect())) == whole


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
