"""Failed task attempts of a workflow grouped into incidents, so that one outage is one alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.timeline import MICROS, running_values
from ..sources.tables import read_source

#: A failure this many seconds after the one before begins a new incident.
GAP_SECONDS = 600


def failures(task_instances: DataFrame) -> DataFrame:
    """Attempts that failed for good, with what incidents are made of."""
    return task_instances.where("state = 'failed' AND end_date IS NOT NULL").select("dag_id", "task_id", "run_id", "end_date")


def failure_incidents(failed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per incident of :func:`failures`: first and last failure, their number, and the distinct tasks and runs.

    Where an incident begins is found from the distinct times of each workflow, in blocks of time, so that a
    workflow with most of the failures is not the work of one task.
    """
    at = F.unix_micros("end_date").alias("at")
    times = failed.select("dag_id", at).distinct().withColumn("last", F.col("at"))
    times = running_values(times, ["dag_id"], "at", maxima=["last"], before=True)
    begins = F.col("last").isNull() | (F.col("at") - F.col("last") >= gap_seconds * MICROS)
    times = times.select("dag_id", "at", F.when(begins, F.col("at")).alias("begun"))
    begun = running_values(times, ["dag_id"], "at", maxima=["begun"]).withColumnRenamed("dag_id", "of")
    placed = failed.join(begun, (F.col("dag_id") == F.col("of")) & (F.unix_micros("end_date") == F.col("at")))
    found = placed.groupBy("dag_id", "begun").agg(
        F.min("end_date").alias("incident_start"),
        F.max("end_date").alias("incident_end"),
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("task_id").alias("failed_tasks"),
        F.countDistinct("run_id").alias("failed_runs"),
    )
    return found.drop("begun")


def run_failure_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_incidents(failures(read_source(spark, source_dir, "task_instances")))


# Expected result as DuckDB SQL over the source tables, used by the tests.
FAILURE_INCIDENTS_SQL = """
WITH failed AS (
    SELECT *, coalesce(end_date - lag(end_date) OVER (PARTITION BY dag_id ORDER BY end_date) >= INTERVAL 10 MINUTE, true) AS begins
    FROM task_instances WHERE state = 'failed' AND end_date IS NOT NULL
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY dag_id ORDER BY end_date RANGE UNBOUNDED PRECEDING) AS incident FROM failed
)
SELECT dag_id, min(end_date) AS incident_start, max(end_date) AS incident_end, count(*) AS failures,
       count(DISTINCT task_id) AS failed_tasks, count(DISTINCT run_id) AS failed_runs
FROM numbered GROUP BY dag_id, incident
"""
