"""Live deadline labels: monitor runs labelled met or timed_out as run records stream in.

The stream only appends the records that decide labels: monitor runs and the runs of
their upstream workflows. It keeps no state between records, so a record may arrive at
any time, weeks late or for a date rerun long ago. The labels are computed when they are
read, by :func:`sparkmart.plans.runlog.deadline_status` over the records stored so far.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.columns import col
from ..plans.runlog import DEADLINE_LIMITS_SECONDS, MONITOR_PREFIX, MONITOR_UPSTREAM_PREFIX, deadline_status
from ..session import fresh_folder
from .jobs import append_to_parquet, read_table_stream, run_to_completion

RUN_COLUMNS = ("dag_id", "run_id", "execution_date", "state", "start_date", "end_date")


def deadline_runs(runs: DataFrame) -> DataFrame:
    """The monitor and upstream runs, with the columns that labels depend on."""
    dag = col("dag_id")
    return runs.where(dag.startswith(MONITOR_PREFIX) | dag.startswith(MONITOR_UPSTREAM_PREFIX)).select(
        *[col(c) for c in RUN_COLUMNS]
    )


def current_deadline_labels(stored: DataFrame, limits: Sequence[int] = DEADLINE_LIMITS_SECONDS) -> DataFrame:
    """The labels as of the records stored so far, one row per monitor run and limit."""
    return deadline_status(stored, limits)


def stream_deadline_status(spark: SparkSession, source_dir: str, sink: str) -> StreamingQuery:
    """Append the monitor and upstream runs that arrived since the last run."""
    return append_to_parquet(deadline_runs(read_table_stream(spark, source_dir, "dag_runs")), sink)


def run_stream_deadline_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every run record of ``source_dir`` as a stream and return the current labels."""
    sink = fresh_folder(spark, "stream_deadline_status")
    return current_deadline_labels(run_to_completion(spark, stream_deadline_status(spark, source_dir, sink), sink))
