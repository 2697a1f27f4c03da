"""Run-log rules on small made-up run records."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sparkmart.functions.time import utc_text, utc_text_trimmed
from sparkmart.plans.intervals import backfill_partitions
from sparkmart.plans.runlog import (
    conf_json_decode,
    conf_json_encode,
    deadline_status,
    latest_run_per_dag,
    records_to_long,
    upstream_readiness,
)

UTC = dt.timezone.utc
RUNS = (
    "id bigint, dag_id string, run_id string, run_type string, state string, execution_date timestamp, "
    "data_interval_start timestamp, data_interval_end timestamp, start_date timestamp, end_date timestamp, "
    "external_trigger boolean, conf string"
)


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def run(i, dag, state, exec_ts, start=None, end=None, conf=None, run_id=None):
    return (i, dag, run_id or f"scheduled__{exec_ts.isoformat()}", "scheduled", state, exec_ts, exec_ts,
            exec_ts, start, end, False, conf)


def test_conf_decode_odd_values(spark):
    # Made-up configuration texts, including malformed ones.
    confs = [
        '{"nama": "tim data", "divisi": "ENG", "datetime": "2026-02-03 07:00:05.123456"}',
        '{"nama": "ops", "divisi": "BI", "datetime": null}',
        '{"nama": "tim data", "divisi": "ENG"',
        '{"Nama": "upper", "nama": "caf\\u00e9"}',
        "[1, 2]",
        "",
        None,
        "{}",
        '{"nama": "x"} trailing',
        '  {"nama": "spaced"}  ',
    ]
    df = spark.createDataFrame([run(i, "d", "success", ts(2026, 1, 1), conf=c) for i, c in enumerate(confs)], RUNS)
    got = {r["id"]: (r["nama"], r["divisi"], r["datetime"]) for r in conf_json_decode(df).collect()}
    assert got[0] == ("tim data", "ENG", "2026-02-03 07:00:05.123456")
    assert got[1] == ("ops", "BI", None)
    assert got[2] == (None, None, None)
    assert got[3] == ("café", None, None)
    assert got[4] == got[5] == got[6] == got[7] == got[8] == (None, None, None)
    assert got[9] == ("spaced", None, None)


def test_conf_encode_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([run(1, "d", "running", ts(2026, 1, 16, 21, 20, 0, 987654))], RUNS)
    text = conf_json_encode(df).collect()[0]["json"]
    parsed = json.loads(text)
    assert list(parsed) == ["dag_id", "run_id", "state", "execution_date", "end_date"]
    assert parsed["execution_date"] == "2026-01-16T21:20:00.987Z" and parsed["end_date"] is None


def test_latest_run_ties_break_on_run_id_then_id(spark):
    t = ts(2026, 5, 1)
    df = spark.createDataFrame(
        [
            run(1, "a", "success", t, run_id="manual__x"),
            run(2, "a", "failed", t, run_id="scheduled__x"),
            run(3, "a", "queued", t, run_id="scheduled__x"),
            run(4, "a", "success", ts(2026, 4, 1)),
            run(5, "b", "running", ts(2026, 1, 1)),
        ],
        RUNS,
    )
    assert sorted(r["id"] for r in latest_run_per_dag(df).collect()) == [3, 5]


def test_long_form_text(spark):
    df = spark.createDataFrame([run(7, "d", "success", ts(2026, 1, 2, 3, 4, 5, 120000), end=ts(2026, 1, 2, 3, 4, 5))], RUNS)
    rows = {r["key"]: (r["type"], r["value"]) for r in records_to_long(df).collect()}
    assert len(rows) == 12
    assert rows["execution_date"] == ("timestamp", "2026-01-02 03:04:05.12")
    assert rows["end_date"] == ("timestamp", "2026-01-02 03:04:05")
    assert rows["start_date"] == ("timestamp", None)
    assert rows["external_trigger"] == ("boolean", "false")
    assert rows["id"] == ("bigint", "7")


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "America/New_York", "Europe/Berlin"])
def test_utc_text_under_another_session_zone(spark, zone):
    # 2026-03-08 07:30 UTC is inside New York's spring-forward gap when read as a
    # local time, and 2026-10-25 00:30 UTC sits in Berlin's repeated hour.
    instants = [ts(2026, 1, 2, 23, 30, 0, 500000), ts(2026, 3, 8, 2, 30), ts(2026, 3, 8, 7, 30),
                ts(2026, 10, 25, 0, 30), ts(2026, 10, 25, 1, 30)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [tuple(r) for r in df.select(utc_text("t"), utc_text_trimmed("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        ("2026-01-02 23:30:00", "2026-01-02 23:30:00.5"),
        ("2026-03-08 02:30:00", "2026-03-08 02:30:00"),
        ("2026-03-08 07:30:00", "2026-03-08 07:30:00"),
        ("2026-10-25 00:30:00", "2026-10-25 00:30:00"),
        ("2026-10-25 01:30:00", "2026-10-25 01:30:00"),
    ]


def test_readiness_flags(spark):
    m = ts(2026, 1, 1, 10, 5)
    df = spark.createDataFrame(
        [
            run(1, "sensor_dag_1", "success", m + dt.timedelta(seconds=20)),
            run(2, "sensor_sleep_1", "success", m),
            run(3, "sensor_sleep_1", "success", m),
            run(4, "sensor_sleep_1", "failed", m - dt.timedelta(minutes=2)),
            run(5, "sensor_dag_2", "success", m),
            run(6, "sensor_sleep_2", "success", m - dt.timedelta(minutes=2)),
            run(7, "sensor_sleep_2", "success", m),
            run(8, "sensor_dag_3", "queued", m),
        ],
        RUNS,
    )
    got = {r["dag_id"]: (r["upstream_dag_id"], r["current_ready"], r["prev_ready"], r["ready"])
           for r in upstream_readiness(df).collect()}
    assert got == {
        "sensor_dag_1": ("sensor_sleep_1", True, False, False),
        "sensor_dag_2": ("sensor_sleep_2", True, True, True),
        "sensor_dag_3": ("sensor_sleep_3", False, False, False),
    }


def test_deadline_labels(spark):
    day = ts(2026, 3, 1)
    start = ts(2026, 3, 2, 0, 0, 0)
    df = spark.createDataFrame(
        [
            run(1, "market_monitor_1", "success", day, start=start),
            run(2, "potential_market_1", "success", day, end=start + dt.timedelta(seconds=200)),
            run(3, "potential_market_1", "success", day, end=start + dt.timedelta(seconds=250)),
            run(4, "market_monitor_2", "success", day, start=start),
            run(5, "potential_market_2", "success", day, end=start - dt.timedelta(hours=1)),
            run(6, "market_monitor_3", "running", day, start=start),
            run(7, "potential_market_3", "failed", day, end=start),
            run(8, "market_monitor_4", "queued", day),
        ],
        RUNS,
    )
    got = {(r["dag_id"], r["limit_seconds"]): r["status"] for r in deadline_status(df).collect()}
    assert got == {
        ("market_monitor_1", 60): "timed_out", ("market_monitor_1", 300): "met", ("market_monitor_1", 1200): "met",
        ("market_monitor_2", 60): "met", ("market_monitor_2", 300): "met", ("market_monitor_2", 1200): "met",
        ("market_monitor_3", 60): "timed_out", ("market_monitor_3", 300): "timed_out",
        ("market_monitor_3", 1200): "timed_out",
    }


TASKS = "dag_id string, state string, duration double, execution_date timestamp"


def test_backfill_replaces_only_chosen_dates(spark, scratch_dir):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    first = spark.createDataFrame(
        [("a", "success", 1.0, ts(2026, 1, 1, 5)), ("a", "failed", None, ts(2026, 1, 2, 5)),
         ("b", "success", 2.0, ts(2026, 1, 3, 23, 59))],
        TASKS,
    )
    table = "gold.backfill_case"
    backfill_partitions(spark, first, table, root=scratch_dir)
    later = spark.createDataFrame([("a", "success", 5.0, ts(2026, 1, 1, 6)), ("a", "success", 1.0, ts(2026, 1, 1, 7))], TASKS)
    once = sorted(tuple(r) for r in backfill_partitions(spark, later, table, dates=[d1, d3], root=scratch_dir).collect())
    again = sorted(tuple(r) for r in backfill_partitions(spark, later, table, dates=[d1, d3], root=scratch_dir).collect())
    assert once == again == [(d1, "a", 2, 0, 6.0), (d2, "a", 1, 1, None)]


def test_backfill_table_is_partitioned(spark, scratch_dir):
    df = spark.createDataFrame([("a", "success", 1.0, ts(2026, 1, 1, 5))], TASKS)
    backfill_partitions(spark, df, "gold.backfill_layout", root=scratch_dir)
    parts = [r[0] for r in spark.sql("SHOW PARTITIONS gold.backfill_layout").collect()]
    assert parts == ["interval_date=2026-01-01"]


def test_sensor_wait_seconds(spark):
    from sparkmart.plans.runlog import sensor_wait_seconds

    m = ts(2026, 1, 1, 10, 5)
    df = spark.createDataFrame(
        [
            run(1, "sensor_dag_1", "success", m + dt.timedelta(seconds=10), start=m + dt.timedelta(seconds=40)),
            run(2, "sensor_sleep_1", "success", m, end=m + dt.timedelta(seconds=30)),
            run(3, "sensor_sleep_1", "success", m, end=m + dt.timedelta(seconds=35)),
            run(4, "sensor_dag_2", "success", m, start=m),
            run(5, "sensor_sleep_2", "success", m, end=m + dt.timedelta(seconds=5)),
            run(6, "sensor_dag_3", "queued", m),
            run(7, "sensor_sleep_3", "failed", m, end=m),
        ],
        RUNS,
    )
    got = {r["dag_id"]: r["wait_seconds"] for r in sensor_wait_seconds(df).collect()}
    assert got == {"sensor_dag_1": 10.0, "sensor_dag_2": -5.0, "sensor_dag_3": None}
