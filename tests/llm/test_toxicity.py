"""Toxicity scores by their accuracy on held-out texts. All texts, insults included, are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from sparkmart.llm import toxicity

INSULTS = ["blorgface", "blorghead", "snarkwit", "grumbletoad", "Blorgnose"]


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 120))
        toxic = int(i % 5 == 0)
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(INSULTS)
            text.append(rng.choice(INSULTS) + "!")
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(None, "x", ""), (9001, None, ""), (9002, "", "")], "doc_id long, text string, toxic string")
    # Labels of held-out documents are turned round: they must have no influence.
    wrong = [(i, 1 - y if zlib.crc32(str(i).encode()) % 5 == 0 else y) for i, _, y in rows]
    labels = spark.createDataFrame([*wrong, *wrong[:20], (3, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.scores(docs, toxicity.fit(docs, labels)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    truth = {i: y for i, _, y in rows}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert all(r.predicted == 0 for r in found if r.doc_id is None or r.doc_id > 9000)


def test_label_model_recovers_accuracies_of_correlated_voters():
    rng = np.random.default_rng(5)
    truth = rng.random(40_000) < 0.2
    votes = np.zeros((len(truth), toxicity.VOTERS), bool)
    for k, (hit, false) in enumerate([(0.8, 0.02), (0.6, 0.05), (0.7, 0.1)]):
        votes[:, k] = rng.random(len(truth)) < np.where(truth, hit, false)
    # The fourth and fifth mostly repeat the third, so they add little.
    votes[:, 3] = votes[:, 4] = votes[:, 2]
    packed = votes @ (1 << np.arange(toxicity.VOTERS))
    patterns, place = np.unique(packed, return_inverse=True)
    known = np.arange(len(truth)) < 4000
    sure = np.stack([np.bincount(place[known & (truth == k)], minlength=len(patterns)) for k in (False, True)])
    groups = toxicity.correlated_voters((patterns[:, None] >> np.arange(toxicity.VOTERS) & 1).astype(float), sure.astype(float))
    assert sorted(map(sorted, (g for g in groups if len(g) > 1))) == [[2, 3, 4]]
    toxic = toxicity.posterior_labels(patterns, np.bincount(place), sure)
    share = np.bincount(place, truth) / np.bincount(place)
    large = np.bincount(place) > 500
    assert np.abs(toxic - share)[large].max() < 0.1


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.scores(docs, toxicity.fit(docs, none)).collect()] == [0]
    assert toxicity.scores(docs.where(F.lit(False)), toxicity.fit(docs.where(F.lit(False)), none)).count() == 0
