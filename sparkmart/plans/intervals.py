"""Schedule intervals over the run logs: interval totals, missing runs and backfills.

A schedule's ticks split time into half-open intervals ``[tick, next tick)``. Rows are
assigned to intervals by column arithmetic (:mod:`sparkmart.functions.schedule`), so
totals per interval are one aggregate with map-side combine and no calendar join.

Missing runs compare a calendar of elapsed ticks per workflow with the runs that
exist: the calendar is an integer range of tick indices, filled in blocks spread over
the cluster, and the comparison is a left-anti join on (workflow, tick).

Backfills recompute daily totals for chosen dates and replace only those partitions
of a date-partitioned table (dynamic partition overwrite); other dates are untouched
and a rerun with the same dates changes nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schedule import MICROS_PER_DAY, DailyInZone, Every, Schedule, Weekly, schedule_for_prefix
from ..operators.columns import col
from ..operators.relational import explode_range
from ..sources.catalog import catalog_table_scan, ensure_namespace, qualified, quote_name, table_location
from ..sources.tables import read_source

# Schedules of the workflows, as used by the interval reports.
MINUTELY = Every.minutes(1)                            # '* * * * *'
DAILY_0700_JAKARTA = DailyInZone(7, 0, "Asia/Jakarta")  # '0 7 * * *', 00:00 UTC
DAILY_0930_JAKARTA = DailyInZone(9, 30, "Asia/Jakarta")  # '30 9 * * *', 02:30 UTC
FRIDAY_TWO_HOURLY = Weekly.on("fri", range(9, 22, 2), 15)  # '15 9-21/2 * * fri', UTC

# Workflow families by dag_id prefix: schedule and whether missed intervals are caught up.
CATCHUP_ON = (
    ("potential_market_", Every.daily(0, 0)),
    ("schedule_", Every.daily(2, 30)),
)
CATCHUP_OFF = (
    ("sensor_sleep_", MINUTELY),
    ("sensor_dag_", MINUTELY),
    ("market_monitor_", Every.daily(0, 0)),
    ("exercise_", FRIDAY_TWO_HOURLY),
)


# ---------------------------------------------------------------- interval totals

def interval_totals(
    df: DataFrame,
    schedule: Schedule,
    time_column: str = "end_date",
    value_column: str = "duration",
) -> DataFrame:
    """Rows and value sum per schedule interval of ``time_column`` (NULL times ignored).

    Returns window_start, window_end, attempts and total_duration (NULL when every
    value in the interval is NULL), one row per interval holding at least one row.
    """
    k = schedule.floor_index(col(time_column))
    totals = (
        df.where(col(time_column).isNotNull())
        .groupBy(k.alias("__k"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum(col(value_column).cast("double")).alias("total_duration"))
    )
    return totals.select(
        schedule.tick_time(F.col("__k")).alias("window_start"),
        schedule.tick_time(F.col("__k") + F.lit(1)).alias("window_end"),
        F.col("attempts"),
        F.col("total_duration"),
    )


# ---------------------------------------------------------------- missing intervals

def _family_filter(dag_id: Column, families: Sequence[tuple[str, Schedule]]) -> Column:
    cond = None
    for prefix, _ in families:
        c = dag_id.startswith(prefix)
        cond = c if cond is None else cond | c
    return cond


def default_as_of(dag_runs: DataFrame) -> Column:
    """The latest data_interval_end of the log, as a scalar subquery."""
    return dag_runs.select(F.max(col("data_interval_end"))).scalar()


def _as_of_column(dag_runs: DataFrame, as_of: dt.datetime | None) -> Column:
    if as_of is None:
        return default_as_of(dag_runs)
    return F.lit(as_of).cast("timestamp")


def _dag_spans(dag_runs: DataFrame, families, as_of: Column) -> DataFrame:
    """Per workflow of the families: first tick index at or after its earliest run and
    the index of the tick that starts its last elapsed interval."""
    firsts = (
        dag_runs.where(_family_filter(col("dag_id"), families))
        .groupBy(col("dag_id"))
        .agg(F.min(col("execution_date")).alias("__first_run"))
        .withColumn("__as_of", as_of)
    )
    return firsts.select(
        "dag_id",
        schedule_for_prefix(F.col("dag_id"), families, "ceil_index", F.col("__first_run")).alias("__lo"),
        (schedule_for_prefix(F.col("dag_id"), families, "floor_index", F.col("__as_of")) - F.lit(1)).alias("__hi"),
    )


def _without_runs(calendar: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Calendar rows (dag_id, interval_start, interval_end) with no run at that tick.

    The runs are reduced to distinct (workflow, logical date) keys first, combined
    map-side, so a run recorded many times cannot pile into one task of the join.
    """
    runs = dag_runs.select(col("dag_id").alias("__d"), col("execution_date").alias("__t")).distinct()
    return calendar.join(
        runs,
        (F.col("dag_id") == F.col("__d")) & (F.col("interval_start") == F.col("__t")),
        "left_anti",
    )


def missing_intervals(
    dag_runs: DataFrame,
    families: Sequence[tuple[str, Schedule]] = CATCHUP_ON,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Every elapsed interval, per workflow with catch-up on, that has no run at its tick."""
    spans = _dag_spans(dag_runs, families, _as_of_column(dag_runs, as_of))
    ticks = explode_range(spans, F.col("__lo"), F.col("__hi"), "__k")
    calendar = ticks.select(
        "dag_id",
        schedule_for_prefix(F.col("dag_id"), families, "tick_time", F.col("__k")).alias("interval_start"),
        schedule_for_prefix(F.col("dag_id"), families, "tick_time", F.col("__k") + F.lit(1)).alias("interval_end"),
    )
    return _without_runs(calendar, dag_runs)


def latest_missing_interval(
    dag_runs: DataFrame,
    families: Sequence[tuple[str, Schedule]] = CATCHUP_OFF,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Per workflow with catch-up off: its latest elapsed interval, if that has no run."""
    spans = _dag_spans(dag_runs, families, _as_of_column(dag_runs, as_of))
    latest = spans.where(F.col("__hi") >= F.col("__lo")).select(
        "dag_id",
        schedule_for_prefix(F.col("dag_id"), families, "tick_time", F.col("__hi")).alias("interval_start"),
        schedule_for_prefix(F.col("dag_id"), families, "tick_time", F.col("__hi") + F.lit(1)).alias("interval_end"),
    )
    return _without_runs(latest, dag_runs)


# ---------------------------------------------------------------- backfill

BACKFILL_TABLE = "gold.daily_task_totals"


def daily_task_totals(task_instances: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Attempts, failed attempts and duration per UTC date of execution_date and dag_id."""
    micros = F.unix_micros(col("execution_date"))
    day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))
    if dates:
        # The span of the dates as a range of times, which the Parquet scan can use to skip data.
        midnight = dt.datetime.min.time()
        first = dt.datetime.combine(min(dates), midnight, dt.timezone.utc)
        end = dt.datetime.combine(max(dates) + dt.timedelta(days=1), midnight, dt.timezone.utc)
        task_instances = task_instances.where((col("execution_date") >= F.lit(first)) & (col("execution_date") < F.lit(end)))
    rows = task_instances.select(day.alias("interval_date"), col("dag_id"), col("state"), col("duration"))
    if dates is not None:
        rows = rows.where(F.col("interval_date").isin(list(dates)))
    return rows.groupBy("interval_date", "dag_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == F.lit("failed"), F.lit(1))).alias("failed"),
        F.sum(F.col("duration").cast("double")).alias("total_duration"),
    ).select("dag_id", "attempts", "failed", "total_duration", "interval_date")


def task_failure_rate(task_instances: DataFrame) -> DataFrame:
    """Per workflow and UTC day of execution_date: attempts, failed attempts and their share."""
    totals = daily_task_totals(task_instances)
    return totals.select(
        "interval_date", "dag_id", "attempts", "failed",
        (F.col("failed") / F.col("attempts")).alias("failure_rate"),
    )


def backfill_partitions(
    spark: SparkSession,
    task_instances: DataFrame,
    table: str = BACKFILL_TABLE,
    dates: Sequence[dt.date] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Replace the partitions of ``dates`` (default: every date present) in ``table``.

    Partitions of other dates keep what they held. A chosen date that has no rows
    ends empty: its partition is dropped from the table. Returns the table's rows.
    """
    # One writer per date: without clustering, every task would write a file into
    # every date it holds, multiplying small files by the task count.
    totals = daily_task_totals(task_instances, dates).repartition("interval_date")
    if dates is not None:
        # The totals (one row per date and workflow) are read twice below: kept in
        # memory so the log is scanned once.
        totals = totals.cache()
    ensure_namespace(spark, table.split(".")[0])
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in totals.schema.fields)
        location = table_location(spark, table, root).replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {qualified(table)} ({columns}) USING parquet "
            f"PARTITIONED BY (interval_date) LOCATION '{location}'"
        )
    # The overwrite mode is set on the table, as a session setting would affect other writers.
    spark.sql(f"ALTER TABLE {qualified(table)} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
    totals.write.insertInto(qualified(table), overwrite=True)
    if dates is not None:
        present = {r[0] for r in totals.select("interval_date").distinct().collect()}
        empty = [d for d in dates if d not in present]
        if empty:
            specs = ", ".join(f"PARTITION (interval_date = DATE'{d.isoformat()}')" for d in empty)
            spark.sql(f"ALTER TABLE {qualified(table)} DROP IF EXISTS {specs}")
        totals.unpersist()
    spark.catalog.refreshTable(table)
    stored = catalog_table_scan(spark, table)
    return stored.select("interval_date", "dag_id", "attempts", "failed", "total_duration")


# ---------------------------------------------------------------- entry points

def _task_totals(spark: SparkSession, source_dir: str, schedule: Schedule) -> DataFrame:
    return interval_totals(read_source(spark, source_dir, "task_instances"), schedule)


def run_interval_totals_minutely(spark: SparkSession, source_dir: str) -> DataFrame:
    return _task_totals(spark, source_dir, MINUTELY)


def run_interval_totals_daily_0700_jakarta(spark: SparkSession, source_dir: str) -> DataFrame:
    return _task_totals(spark, source_dir, DAILY_0700_JAKARTA)


def run_interval_totals_daily_0930_jakarta(spark: SparkSession, source_dir: str) -> DataFrame:
    return _task_totals(spark, source_dir, DAILY_0930_JAKARTA)


def run_interval_totals_friday_two_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _task_totals(spark, source_dir, FRIDAY_TWO_HOURLY)


def run_task_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_failure_rate(read_source(spark, source_dir, "task_instances"))


def run_missing_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_intervals(read_source(spark, source_dir, "dag_runs"))


def run_latest_missing_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_missing_interval(read_source(spark, source_dir, "dag_runs"))


def run_backfill_partitions(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Backfill every date present into ``table``; by default a new, empty table per call."""
    from ..session import fresh_folder

    if table is None:
        location = fresh_folder(spark, "backfill_partitions")
        table = f"gold.daily_task_totals_{location.rsplit('/', 1)[-1]}"
        return backfill_partitions(spark, read_source(spark, source_dir, "task_instances"), table, root=location)
    return backfill_partitions(spark, read_source(spark, source_dir, "task_instances"), table)
