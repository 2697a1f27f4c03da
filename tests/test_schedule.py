"""Schedule arithmetic against ticks listed one by one in Python."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from sparkmart.functions.schedule import DailyInZone, Every, Weekly
from sparkmart.operators.relational import explode_range
from sparkmart.plans.intervals import FRIDAY_TWO_HOURLY

UTC = dt.timezone.utc


def friday_ticks(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    out = []
    day = (start - dt.timedelta(days=8)).replace(hour=0, minute=0, second=0, microsecond=0)
    while day <= end + dt.timedelta(days=8):
        if day.weekday() == 4:
            out += [day.replace(hour=h, minute=15) for h in range(9, 22, 2)]
        day += dt.timedelta(days=1)
    return out


def test_friday_floor_matches_listing(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    samples = [base + dt.timedelta(seconds=rng.randrange(0, 200 * 86400)) for _ in range(300)]
    edges = [dt.datetime(2026, 1, 9, 9, 15, tzinfo=UTC), dt.datetime(2026, 1, 9, 9, 14, 59, 999999, tzinfo=UTC),
             dt.datetime(2026, 1, 9, 21, 15, tzinfo=UTC), dt.datetime(2026, 1, 16, 9, 14, tzinfo=UTC),
             dt.datetime(2026, 1, 9, 11, 15, tzinfo=UTC)]
    samples += edges
    ticks = friday_ticks(min(samples), max(samples))
    df = spark.createDataFrame([(s,) for s in samples], "t timestamp")
    s = FRIDAY_TWO_HOURLY
    got = df.select("t", s.window_start(F.col("t")).alias("a"), s.window_end(F.col("t")).alias("b")).collect()
    for r in got:
        t = r["t"].astimezone(UTC)
        i = bisect.bisect_right(ticks, t) - 1
        assert r["a"].astimezone(UTC) == ticks[i] and r["b"].astimezone(UTC) == ticks[i + 1], t


def test_periodic_and_zoned_daily(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 1, 0, tzinfo=UTC),), (dt.datetime(2026, 3, 1, 2, 30, tzinfo=UTC),),
         (dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC),)],
        "t timestamp",
    )
    jak = DailyInZone(9, 30, "Asia/Jakarta")
    every = Every.daily(2, 30)
    rows = df.select(jak.window_start(F.col("t")).alias("z"), every.window_start(F.col("t")).alias("e"),
                     Every.minutes(1).window_end(F.col("t")).alias("m")).collect()
    starts = [r["z"].astimezone(UTC) for r in rows]
    assert starts == [dt.datetime(2026, 2, 28, 2, 30, tzinfo=UTC), dt.datetime(2026, 3, 1, 2, 30, tzinfo=UTC),
                      dt.datetime(2026, 2, 28, 2, 30, tzinfo=UTC)]
    assert [r["e"].astimezone(UTC) for r in rows] == starts
    assert rows[0]["m"].astimezone(UTC) == dt.datetime(2026, 3, 1, 1, 1, tzinfo=UTC)


def test_zone_with_daylight_saving(spark):
    # Daily at 09:00 in Berlin is 08:00 UTC in winter and 07:00 UTC in summer.
    berlin = DailyInZone(9, 0, "Europe/Berlin")
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 15, 12, 0, tzinfo=UTC),), (dt.datetime(2026, 7, 15, 12, 0, tzinfo=UTC),)], "t timestamp"
    )
    got = [r[0].astimezone(UTC) for r in df.select(berlin.window_start(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 1, 15, 8, 0, tzinfo=UTC), dt.datetime(2026, 7, 15, 7, 0, tzinfo=UTC)]


def test_ceil_index_and_weekly_validation(spark):
    s = Every.minutes(1)
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC),),
                                (dt.datetime(2026, 1, 1, 0, 0, 1, tzinfo=UTC),)], "t timestamp")
    got = [r[0] for r in df.select(s.tick_time(s.ceil_index(F.col("t")))).collect()]
    assert [g.astimezone(UTC).minute for g in got] == [0, 1]
    try:
        Weekly((("fri", 9, 15), ("fri", 9, 15)))._offsets()
    except ValueError:
        pass
    else:
        raise AssertionError("repeated ticks must be rejected")


def test_explode_range_blocks(spark):
    df = spark.createDataFrame([("a", 3, 10_000), ("b", 5, 4), ("c", -3, 2)], "k string, lo bigint, hi bigint")
    out = explode_range(df, F.col("lo"), F.col("hi"), "i", block=1000)
    got = {k: sorted(r["i"] for r in rows) for k, rows in _group(out.collect()).items()}
    assert got["a"] == list(range(3, 10_001))
    assert "b" not in got
    assert got["c"] == list(range(-3, 3))


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["k"], []).append(r)
    return out
