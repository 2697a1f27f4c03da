"""Run-log analytics over workflow runs (``dag_runs``) and task attempts (``task_instances``).

What a scheduler checks one run at a time (is the upstream done, did it finish in
time, what was the last run, who gets an alert) is computed here for every run at
once, as joins and aggregates over the logs:

* latest run per workflow, and any run record as key/type/value rows;
* alert rows (subject and message) for failed and successful task attempts;
* the JSON ``conf`` of each run decoded into fields, and key fields encoded as JSON;
* readiness of each sensor run against its upstream, in the same minute and two
  minutes earlier;
* met or timed-out status of each monitor run against 60, 300 and 1,200 second limits.

A workflow's upstream is found by name: the downstream prefix is swapped for the
upstream prefix and the suffix kept (``sensor_dag_7`` watches ``sensor_sleep_7``).
Upstream sides are reduced to one row per key before they are joined, so a join never
multiplies the downstream rows and a hot key is pre-aggregated map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..functions.json import json_decode, json_encode
from ..functions.time import truncate_minute, utc_text, utc_text_trimmed
from ..operators.columns import col
from ..operators.relational import latest_per_key
from ..sources.catalog import catalog_table_scan, replace_table
from ..sources.tables import read_source

# Alert texts of the notification callbacks.
FAILURE_SUBJECT = "Airflow Failed!"
FAILURE_MESSAGE = "Dag: %s | Task: %s | Log URL: %s"
SUCCESS_SUBJECT = "Airflow Success Notification!"
SUCCESS_MESSAGE = "DAG: %s | Task: %s | Execution Date: %s"
ALERTS_TABLE = "alerts.task_alerts"

# Fields of the stored configuration object.
CONF_SCHEMA = StructType(
    [
        StructField("nama", StringType(), True),
        StructField("divisi", StringType(), True),
        StructField("datetime", StringType(), True),
    ]
)
ENCODED_FIELDS = ("dag_id", "run_id", "state", "execution_date", "end_date")

# Sensors and their upstream workflows, by name prefix.
SENSOR_PREFIX, SENSOR_UPSTREAM_PREFIX = "sensor_dag_", "sensor_sleep_"
MONITOR_PREFIX, MONITOR_UPSTREAM_PREFIX = "market_monitor_", "potential_market_"
READINESS_LAG_MINUTES = 2
DEADLINE_LIMITS_SECONDS = (60, 300, 1200)


def upstream_name(dag_id: Column, prefix: str, upstream_prefix: str) -> Column:
    """The upstream workflow of a downstream one: same suffix, other prefix."""
    return F.concat(F.lit(upstream_prefix), F.substring(dag_id, len(prefix) + 1, 1 << 30))


# ---------------------------------------------------------------- latest run

def latest_run_per_dag(dag_runs: DataFrame) -> DataFrame:
    """Each workflow's latest run: latest execution_date, then greatest run_id, then id."""
    return latest_per_key(
        dag_runs,
        "dag_id",
        [col("execution_date").desc(), col("run_id").desc(), col("id").desc()],
    )


# ---------------------------------------------------------------- records as rows

def _as_text(name: str, data_type) -> Column:
    c = col(name)
    if isinstance(data_type, TimestampType):
        return utc_text_trimmed(c)
    return c.cast("string")


def records_to_long(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Every row as (id, key, type, value) rows, one per column, NULL values kept."""
    entries = [
        F.struct(
            col(id_column).alias("id"),
            F.lit(f.name).alias("key"),
            F.lit(f.dataType.simpleString()).alias("type"),
            _as_text(f.name, f.dataType).alias("value"),
        )
        for f in df.schema.fields
    ]
    return df.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- alerts

def run_alerts(task_instances: DataFrame) -> DataFrame:
    """One alert row per failed or successful attempt: attempt_id, kind, subject, message."""
    state = col("state")
    failed = state == F.lit("failed")
    succeeded = state == F.lit("success")
    message = F.when(
        failed, F.format_string(FAILURE_MESSAGE, col("dag_id"), col("task_id"), col("log_url"))
    ).otherwise(
        F.format_string(SUCCESS_MESSAGE, col("dag_id"), col("task_id"), utc_text(col("execution_date")))
    )
    return task_instances.where(failed | succeeded).select(
        col("attempt_id"),
        F.when(failed, F.lit("failure")).otherwise(F.lit("success")).alias("kind"),
        F.when(failed, F.lit(FAILURE_SUBJECT)).otherwise(F.lit(SUCCESS_SUBJECT)).alias("subject"),
        message.alias("message"),
    )


# ---------------------------------------------------------------- JSON conf

def conf_json_decode(dag_runs: DataFrame) -> DataFrame:
    """id and the nama, divisi and datetime fields of each run's JSON conf."""
    decoded = json_decode(col("conf"), CONF_SCHEMA)
    return dag_runs.select(col("id"), *[decoded[f.name].alias(f.name) for f in CONF_SCHEMA.fields])


def conf_json_encode(dag_runs: DataFrame) -> DataFrame:
    """id and one JSON object holding the run's key fields, NULLs written as null."""
    return dag_runs.select(col("id"), json_encode(*[col(c).alias(c) for c in ENCODED_FIELDS]).alias("json"))


# ---------------------------------------------------------------- readiness

def upstream_readiness(dag_runs: DataFrame) -> DataFrame:
    """For each sensor run: did its upstream succeed in the same minute and 2 minutes before?"""
    sensors = dag_runs.where(col("dag_id").startswith(SENSOR_PREFIX)).select(
        col("dag_id"),
        col("run_id"),
        col("execution_date"),
        upstream_name(col("dag_id"), SENSOR_PREFIX, SENSOR_UPSTREAM_PREFIX).alias("upstream_dag_id"),
        truncate_minute(col("execution_date")).alias("__m"),
    )
    done = (
        dag_runs.where(col("dag_id").startswith(SENSOR_UPSTREAM_PREFIX) & (col("state") == F.lit("success")))
        .select(col("dag_id").alias("__u"), col("execution_date").alias("__t"))
        .distinct()
    )
    cur = done.select(F.col("__u").alias("__cu"), F.col("__t").alias("__ct"), F.lit(True).alias("__cur"))
    prev = done.select(F.col("__u").alias("__pu"), F.col("__t").alias("__pt"), F.lit(True).alias("__prev"))
    lagged = sensors.withColumn("__pm", truncate_minute(col("execution_date"), -READINESS_LAG_MINUTES))
    joined = lagged.join(
        cur, (F.col("upstream_dag_id") == F.col("__cu")) & (F.col("__m") == F.col("__ct")), "left"
    ).join(prev, (F.col("upstream_dag_id") == F.col("__pu")) & (F.col("__pm") == F.col("__pt")), "left")
    current_ready = F.coalesce(F.col("__cur"), F.lit(False))
    prev_ready = F.coalesce(F.col("__prev"), F.lit(False))
    return joined.select(
        "dag_id",
        "run_id",
        "execution_date",
        "upstream_dag_id",
        current_ready.alias("current_ready"),
        prev_ready.alias("prev_ready"),
        (current_ready & prev_ready).alias("ready"),
    )


# ---------------------------------------------------------------- deadlines

def upstream_finish_times(dag_runs: DataFrame, upstream_prefix: str) -> DataFrame:
    """Earliest successful end per upstream workflow and logical date."""
    return (
        dag_runs.where(col("dag_id").startswith(upstream_prefix) & (col("state") == F.lit("success")))
        .groupBy(col("dag_id").alias("__u"), col("execution_date").alias("__t"))
        .agg(F.min(col("end_date")).alias("upstream_finished"))
    )


def label_deadlines(monitors: DataFrame, limits: Sequence[int] = DEADLINE_LIMITS_SECONDS) -> DataFrame:
    """One row per monitor run and limit: 'met' if the upstream finished by start + limit."""
    limit = F.explode(F.array(*[F.lit(int(s)) for s in limits])).alias("limit_seconds")
    per_limit = monitors.select("*", limit)
    deadline = F.unix_micros(F.col("start_date")) + F.col("limit_seconds").cast("bigint") * F.lit(1_000_000)
    met = F.col("upstream_finished").isNotNull() & (F.unix_micros(F.col("upstream_finished")) <= deadline)
    return per_limit.select(
        "dag_id",
        "run_id",
        "execution_date",
        F.col("limit_seconds").cast("int").alias("limit_seconds"),
        "upstream_finished",
        F.when(met, F.lit("met")).otherwise(F.lit("timed_out")).alias("status"),
    )


def deadline_status(dag_runs: DataFrame, limits: Sequence[int] = DEADLINE_LIMITS_SECONDS) -> DataFrame:
    """Monitor runs labelled met or timed_out against each limit."""
    monitors = dag_runs.where(col("dag_id").startswith(MONITOR_PREFIX) & col("start_date").isNotNull()).select(
        col("dag_id"),
        col("run_id"),
        col("execution_date"),
        col("start_date"),
        upstream_name(col("dag_id"), MONITOR_PREFIX, MONITOR_UPSTREAM_PREFIX).alias("__up"),
    )
    finished = upstream_finish_times(dag_runs, MONITOR_UPSTREAM_PREFIX)
    joined = monitors.join(
        finished, (F.col("__up") == F.col("__u")) & (F.col("execution_date") == F.col("__t")), "left"
    )
    return label_deadlines(joined, limits)


def sensor_wait_seconds(dag_runs: DataFrame) -> DataFrame:
    """For each sensor run: seconds from its upstream's successful end to the sensor's start.

    The upstream run is the one of the sensor's minute (its execution_date cut to the
    whole minute); with several successes the earliest end counts. The wait is
    negative when the sensor started first, and NULL when there is no successful
    upstream run or either time is missing.
    """
    sensors = dag_runs.where(col("dag_id").startswith(SENSOR_PREFIX)).select(
        col("dag_id"),
        col("run_id"),
        col("execution_date"),
        col("start_date").alias("sensor_started"),
        upstream_name(col("dag_id"), SENSOR_PREFIX, SENSOR_UPSTREAM_PREFIX).alias("upstream_dag_id"),
        truncate_minute(col("execution_date")).alias("__m"),
    )
    finished = upstream_finish_times(dag_runs, SENSOR_UPSTREAM_PREFIX)
    joined = sensors.join(
        finished, (F.col("upstream_dag_id") == F.col("__u")) & (F.col("__m") == F.col("__t")), "left"
    )
    wait = (F.unix_micros(F.col("sensor_started")) - F.unix_micros(F.col("upstream_finished"))) / F.lit(1_000_000)
    return joined.select(
        "dag_id", "run_id", "execution_date", "upstream_dag_id", "upstream_finished", "sensor_started",
        wait.alias("wait_seconds"),
    )


# ---------------------------------------------------------------- task attempts

TASK_INSTANCE_KEY = ("dag_id", "task_id", "run_id", "map_index")


def task_attempt_summary(task_instances: DataFrame) -> DataFrame:
    """One row per task instance (workflow, task, run, map index) over all its attempts.

    attempts counts the attempt rows, retried says whether there was more than one,
    final_state is the state of the attempt with the highest try_number (the highest
    attempt_id among equal tries), and total_duration sums the durations (NULL if
    none is known). An aggregate with map-side combine: a task instance with very many
    attempt rows is reduced inside each map task.
    """
    last = F.struct(col("try_number"), col("attempt_id"))
    return task_instances.groupBy(*[col(k).alias(k) for k in TASK_INSTANCE_KEY]).agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.count(F.lit(1)) > F.lit(1)).alias("retried"),
        F.max_by(col("state"), last).alias("final_state"),
        F.max(col("try_number")).alias("last_try"),
        F.sum(col("duration").cast("double")).alias("total_duration"),
    )


# ---------------------------------------------------------------- entry points

def run_latest_run_per_dag(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_run_per_dag(read_source(spark, source_dir, "dag_runs"))


def run_run_record_to_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return records_to_long(read_source(spark, source_dir, "dag_runs"))


def run_latest_run_as_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return records_to_long(latest_run_per_dag(read_source(spark, source_dir, "dag_runs")))


def write_alerts(alerts: DataFrame, table: str = ALERTS_TABLE, root: str | None = None) -> DataFrame:
    """Replace the alerts table with ``alerts`` and return the stored rows."""
    replace_table(alerts, table, root)
    return catalog_table_scan(alerts.sparkSession, table)


def run_run_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_alerts(run_alerts(read_source(spark, source_dir, "task_instances")))


def run_conf_json_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return conf_json_decode(read_source(spark, source_dir, "dag_runs"))


def run_conf_json_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    return conf_json_encode(read_source(spark, source_dir, "dag_runs"))


def run_upstream_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    return upstream_readiness(read_source(spark, source_dir, "dag_runs"))


def run_sensor_wait_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_wait_seconds(read_source(spark, source_dir, "dag_runs"))


def run_task_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_attempt_summary(read_source(spark, source_dir, "task_instances"))


def run_deadline_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return deadline_status(read_source(spark, source_dir, "dag_runs"))
