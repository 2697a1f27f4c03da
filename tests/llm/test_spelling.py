"""Spelling variants against a comparison of all words. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sparkmart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(rows):
    seen = Counter()
    for _, text in rows:
        seen.update("".join(c.lower() if c < "a" else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {x: n for x, n in seen.items() if len(x) >= 5 and n >= 3}
    near = {x: [y for y in words if one_edit(x, y)] for x in words}
    forms = {}
    for x, others in near.items():
        best = min(others, key=lambda y: (-words[y], y), default=None)
        if best and words[best] >= 2 * words[x]:
            forms[x] = best
    out = []
    for x, n in words.items():
        root = x
        while root in forms:
            root = forms[root]
        out.append((x, forms.get(x), root, n, len(near[x]), words.get(forms.get(x))))
    return sorted(out)


def test_variants_equal_comparison_of_all_words(spark):
    rng = random.Random(7)
    stems = ["".join(rng.choice("aabé") for _ in range(rng.randint(4, 7))) for _ in range(90)]
    rows = [(i, " ".join(rng.choices(stems, [1 / (k + 1) for k in range(90)], k=90)) + rng.choice([" ", "X1-", ", Aaaaaa aaaaaaa"])) for i in range(120)]
    rows += [(None, rows[0][1]), rows[1], (500, None), (501, ""), (502, "œuvre " + "z" * 3000 + " ÀÀÀÀÀ ààààà× " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    expected = plain_variants(rows)
    assert len(expected) > 60 and any(r[1] != r[2] for r in expected if r[1])
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == expected


def test_sections_of_a_trie_share_their_nodes(spark, monkeypatch):
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(3000)})
    rows = spark.createDataFrame([(x,) for x in words], "key string").repartition(4)
    monkeypatch.setattr(spelling, "SECTIONS", 9)
    monkeypatch.setattr(type(rows), "count", lambda self: 90_000)
    numbers = {}
    for r in spelling.numbered_nodes(rows, "key", "nodes").collect():
        assert len(r["nodes"]) == len(r["key"]) + 1
        for k, node in enumerate(r["nodes"]):
            assert numbers.setdefault(r["key"][:k], node) == node
    assert len(set(numbers.values())) == len(numbers)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PART", 10)
    parts = list(spelling._parts("Alpha betagamma, deltaÉpsilon  zeta"))
    assert "".join(parts) == "alpha betagamma, deltaÉpsilon  zeta" and len(parts) > 1
    assert [x for p in parts for x in spelling.LETTERS.findall(p)] == ["alpha", "betagamma", "deltaÉpsilon", "zeta"]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
