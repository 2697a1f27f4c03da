"""Streams against their batch forms, across stops, restarts and newly arriving files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from sparkmart.plans.runlog import MONITOR_PREFIX, MONITOR_UPSTREAM_PREFIX, deadline_status
from sparkmart.sources.tables import read_source
from sparkmart.streaming.deadlines import current_deadline_labels, stream_deadline_status

AT = dt.datetime(2026, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def _split_files(source_dir, table, folder):
    """Writers of the two halves of a table as separate files in ``folder``."""
    t = pq.read_table(f"{source_dir}/{table}.parquet")
    half = t.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    return (
        lambda: pq.write_table(t.slice(0, half), f"{folder}/{table}_1.parquet"),
        lambda: pq.write_table(t.slice(half), f"{folder}/{table}_2.parquet"),
        half,
    )


def test_live_deadlines_converge_to_batch_after_restart(spark, sf_dir, scratch_dir):
    source = f"{scratch_dir}/source"
    write_first, write_rest, _ = _split_files(sf_dir, "dag_runs", source)
    write_first()
    sink = f"{scratch_dir}/labels"
    stream_deadline_status(spark, source, sink).awaitTermination()
    write_rest()
    stream_deadline_status(spark, source, sink).awaitTermination()
    live = current_deadline_labels(spark.read.parquet(sink))
    assert rows(live) == rows(deadline_status(read_source(spark, sf_dir, "dag_runs")))


def test_live_deadlines_count_records_that_arrive_weeks_late(spark, scratch_dir):
    start = dt.datetime(2026, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    weeks = dt.timedelta(weeks=4)
    upstream, monitor = MONITOR_UPSTREAM_PREFIX + "1", MONITOR_PREFIX + "1"
    schema = "dag_id string, run_id string, execution_date timestamp, state string, start_date timestamp, end_date timestamp"
    arrivals = [
        [(upstream, "u2", start + weeks, "success", start + weeks, start + weeks)],
        [(monitor, "m1", start, "running", start, None)],
        [(upstream, "u1", start, "success", start, start + dt.timedelta(seconds=30))],
    ]
    source, sink = f"{scratch_dir}/dag_runs.parquet", f"{scratch_dir}/late"
    for records in arrivals:
        spark.createDataFrame(records, schema).write.mode("append").parquet(source)
        stream_deadline_status(spark, scratch_dir, sink).awaitTermination()
    live = current_deadline_labels(spark.read.parquet(sink))
    assert {r["status"] for r in live.collect()} == {"met"}
    assert rows(live) == rows(deadline_status(spark.read.parquet(source)))


def _attempt_file(path, ends):
    import pyarrow as pa

    table = pa.table({
        "end_date": pa.array(ends, pa.timestamp("us", tz="UTC")),
        "duration": pa.array([float(i + 1) for i in range(len(ends))], pa.float64()),
    })
    pq.write_table(table, path)
