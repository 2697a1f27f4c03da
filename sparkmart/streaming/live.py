"""Live reports: tables that are corrected as late rows arrive.

The rows that a report depends on are kept in parts, chosen so that each part of the report follows from one part of the rows.
Each micro-batch adds its rows and computes anew only the parts that it touches. A batch that is repeated
after a crash replaces what it wrote before, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import truncate_minute
from ..operators.columns import col
from ..operators.timeline import DAY
from ..plans.incidents import failure_incidents, failures
from ..plans.runlog import READINESS_LAG_MINUTES, SENSOR_PREFIX, SENSOR_UPSTREAM_PREFIX, upstream_readiness
from ..session import fresh_folder
from .jobs import checkpoint_for, read_table_stream

#: Parts into which workflows are spread for reports where all times of one depend on each other.
WORKFLOW_PARTS = 64


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    df.repartition(*parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def keep_report(
    rows: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    part: Column,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``report`` of the streamed ``rows`` up to date in ``folder``.

    ``rows`` have a column ``part``. The report of the rows of some parts must be those rows of the whole report for which the
    expression ``part`` gives these parts.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept, spark = f"{folder}/rows", batch.sparkSession
        _replace_parts(batch.withColumn("batch", F.lit(batch_id)), kept, "part", "batch")
        if not was_written(spark, kept):
            return
        stored = spark.read.schema(batch.schema.add("batch", "long")).parquet(kept)
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select("part").distinct().collect()]
        if touched:
            found = report(stored.where(F.col("part").isin(touched)).drop("part", "batch"))
            _replace_parts(found.withColumn("part", part), f"{folder}/report", "part")

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_for(folder))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def was_written(spark: SparkSession, folder: str) -> bool:
    """Whether a folder was written at all."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def current_report(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The report as of the last finished batch, with the columns of ``schema``; empty before the first."""
    if not was_written(spark, f"{folder}/report"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/report").drop("part")


# ---------------------------------------------------------------- upstream readiness

READINESS_SCHEMA = (
    "dag_id string, run_id string, execution_date timestamp, upstream_dag_id string, "
    "current_ready boolean, prev_ready boolean, ready boolean"
)


def _day(c: Column) -> Column:
    return F.floor(F.unix_micros(c) / F.lit(DAY)).cast("int")


def stream_upstream_readiness(spark: SparkSession, source_dir: str, folder: str) -> StreamingQuery:
    """Keep the readiness of each sensor run up to date as run records arrive, in any order and however late.

    A part is a day. A successful upstream run is kept with the day of each sensor minute that asks for it.
    """
    runs, time = read_table_stream(spark, source_dir, "dag_runs"), col("execution_date")
    sensor = col("dag_id").startswith(SENSOR_PREFIX)
    upstream = col("dag_id").startswith(SENSOR_UPSTREAM_PREFIX) & (col("state") == "success")
    days = F.array_distinct(F.array(_day(time), _day(truncate_minute(time, READINESS_LAG_MINUTES))))
    parts = F.explode(F.when(sensor, F.array(_day(time))).otherwise(days)).alias("part")
    rows = runs.where(sensor | upstream).select("dag_id", "run_id", "state", "execution_date", parts)
    return keep_report(rows, upstream_readiness, _day(F.col("execution_date")), folder)


def run_stream_upstream_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every run record of ``source_dir`` as a stream and return the readiness table."""
    folder = fresh_folder(spark, "stream_upstream_readiness")
    stream_upstream_readiness(spark, source_dir, folder).awaitTermination()
    return current_report(spark, folder, READINESS_SCHEMA)


# ---------------------------------------------------------------- failure incidents

INCIDENT_SCHEMA = (
    "dag_id string, incident_start timestamp, incident_end timestamp, failures long, failed_tasks long, failed_runs long"
)


def stream_failure_incidents(spark: SparkSession, source_dir: str, folder: str) -> StreamingQuery:
    """Keep the incidents of all workflows up to date as attempts arrive; a late failure may join two of them."""
    part = F.pmod(F.xxhash64("dag_id"), F.lit(WORKFLOW_PARTS)).cast("int")
    rows = failures(read_table_stream(spark, source_dir, "task_instances")).withColumn("part", part)
    return keep_report(rows, failure_incidents, part, folder)


def run_stream_failure_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every task attempt of ``source_dir`` as a stream and return the table of incidents."""
    folder = fresh_folder(spark, "stream_failure_incidents")
    stream_failure_incidents(spark, source_dir, folder).awaitTermination()
    return current_report(spark, folder, INCIDENT_SCHEMA)
