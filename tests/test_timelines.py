"""Version matches, peaks, incidents and ranks against plain SQL, and on time lines that cross blocks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_multiset, duck, duck_columns, spark_rows
from sparkmart.operators.timeline import running_values
from sparkmart.plans import concurrency, deliveries, incidents, ranking

STATED = [
    ("delivery_version_match", deliveries.run_delivery_version_match, deliveries.DELIVERY_VERSION_MATCH_SQL),
    ("peak_concurrency", concurrency.run_peak_concurrency, concurrency.PEAK_CONCURRENCY_SQL),
    ("failure_incidents", incidents.run_failure_incidents, incidents.FAILURE_INCIDENTS_SQL),
    ("place_popularity_rank", ranking.run_place_popularity_rank, ranking.PLACE_POPULARITY_RANK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", STATED, ids=[c[0] for c in STATED])
def test_matches_sql(spark, data_dir, scale, name, fn, sql):
    folder = str(data_dir / scale)
    df = fn(spark, folder)
    assert df.columns == duck_columns(folder, sql)
    assert_same_multiset(spark_rows(df), duck(folder, sql))


@pytest.mark.parametrize("before", [False, True])
def test_running_values_cross_blocks(spark, before):
    rng = random.Random(1)
    rows = [(k, t, rng.randint(-3, 3), rng.choice([None, t])) for k in ("a", None) for t in rng.sample(range(-500, 500), 200)]
    df = spark.createDataFrame(rows, "k string, at long, n long, seen long")
    expected = []
    for k, t, _, _ in rows:
        past = [r for r in rows if r[0] == k and (r[1] < t or r[1] == t and not before)]
        expected.append((k, t, sum(r[2] for r in past) if past else None, max((r[3] for r in past if r[3] is not None), default=None)))
    for block in (1, 70, 10_000):
        assert_same_multiset(spark_rows(running_values(df, ["k"], "at", ["n"], ["seen"], block, before)), expected)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_peaks_on_days_without_a_change(spark):
    rows = [("a", at(1, 12), at(4)), ("a", at(1, 13), None), ("b", at(2), at(2, 1)), ("b", at(3), at(3)), ("b", None, at(3))]
    df = spark.createDataFrame(rows, "dag_id string, start_date timestamp, end_date timestamp")
    found = concurrency.peak_concurrency(df, at(5, 6)).select("dag_id", F.day("day"), "peak", F.unix_micros("peak_at") / 3.6e9 % 24)
    assert_same_multiset(
        spark_rows(found),
        [("a", 1, 2, 13.0), ("a", 2, 2, 0.0), ("a", 3, 2, 0.0), ("a", 4, 1, 0.0), ("a", 5, 1, 0.0), ("b", 2, 1, 0.0)]
        + [(None, 1, 2, 13.0), (None, 2, 3, 0.0), (None, 3, 2, 0.0), (None, 4, 1, 0.0), (None, 5, 1, 0.0)],
    )


def test_incidents_end_after_exactly_ten_minutes(spark):
    times = [at(1, 0, 50), at(1, 0, 59), at(1, 1, 8), at(1, 1, 18), at(1, 1, 18), at(3)]
    df = spark.createDataFrame([("a", f"t{i % 2}", "r", t) for i, t in enumerate(times)], "dag_id string, task_id string, run_id string, end_date timestamp")
    assert sorted(r[3:] for r in spark_rows(incidents.failure_incidents(df))) == [(1, 1, 1), (2, 2, 1), (3, 2, 1)]


def test_ranks_of_large_and_negative_values(spark):
    rng = random.Random(2)
    numbers = [rng.choice([-1, 1]) * rng.getrandbits(rng.randint(0, 63)) for _ in range(400)] + [0, 0, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(x,) for x in numbers], "x long")
    expected = [(x, sum(y > x for y in numbers), sum(y <= x for y in numbers), len(numbers)) for x in set(numbers)]
    assert_same_multiset(spark_rows(ranking.ranked_values(df, "x")), expected)
