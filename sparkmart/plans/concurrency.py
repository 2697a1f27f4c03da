"""The most task attempts running at once per day, for each workflow and for all together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.timeline import DAY, running_values
from ..session import resolve_at
from ..sources.tables import read_source


def peak_concurrency(task_instances: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per workflow and UTC day, and per day over all workflows (dag_id NULL): the peak and when it began.

    Attempts without an end run until ``as_of``, by default the latest end in the table. A sweep along the time line adds up
    starts and ends; days without either get the level that the day before ended with.
    """
    if as_of is None:
        now = task_instances.agg(F.unix_micros(F.max("end_date"))).first()[0]
    else:
        now = (resolve_at(as_of) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    begin, end = F.unix_micros("start_date"), F.coalesce(F.unix_micros("end_date"), F.lit(now).cast("long"))
    attempts = task_instances.select("dag_id", begin.alias("begin"), end.alias("end")).where("end > begin")
    changes = F.inline(F.expr("array(struct(begin as at, 1 as running), struct(end as at, -1 as running))"))
    own = attempts.select("dag_id", changes).groupBy("dag_id", "at").agg(F.sum("running").alias("running"))
    own = own.select(F.lit(False).alias("together"), "dag_id", "at", "running")
    together = own.groupBy("at").agg(F.sum("running").alias("running"))
    points = own.union(together.select(F.lit(True), F.lit(None), "at", "running"))
    # Each day with a change gets a point at midnight, so that what already runs then counts from there.
    keys = ["together", "dag_id"]
    midnights = points.select(*keys, (F.floor(F.col("at") / F.lit(DAY)) * DAY).alias("at"), F.lit(0).alias("running"))
    points = points.union(midnights).groupBy(*keys, "at").agg(F.sum("running").alias("running"))
    level = running_values(points, keys, "at", ["running"]).withColumn("day", F.floor(F.col("at") / F.lit(DAY)))
    days = level.groupBy(*keys, "day").agg(
        F.max(F.struct("running", (-F.col("at")).alias("earlier"))).alias("top"), F.max_by("running", "at").alias("left_over")
    )
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    days = days.withColumn("following", following)
    changed = days.select(*keys, "day", F.col("top.running").alias("peak"), (-F.col("top.earlier")).alias("at"))
    still = days.where("left_over > 0 AND following > day + 1").select(
        *keys, F.explode(F.expr("sequence(day + 1, following - 1)")).alias("day"), F.col("left_over").alias("peak")
    )
    found = changed.union(still.withColumn("at", F.col("day") * DAY)).where("peak > 0")
    return found.select(
        "dag_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak", F.timestamp_micros("at").alias("peak_at")
    )


def run_peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrency(read_source(spark, source_dir, "task_instances"))


# Expected result as DuckDB SQL over the source tables, used by the tests: attempts are counted at every start and midnight.
PEAK_CONCURRENCY_SQL = """
WITH attempts AS (
    SELECT dag_id, start_date AS s, coalesce(end_date, (SELECT max(end_date) FROM task_instances)) AS e
    FROM task_instances
),
grouped AS (
    SELECT dag_id AS k, dag_id, s, e FROM attempts WHERE e > s
    UNION ALL SELECT '*', NULL, s, e FROM attempts WHERE e > s
),
moments AS (
    SELECT k, s AS moment FROM grouped
    UNION
    SELECT k, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
    FROM grouped
),
counted AS (
    SELECT m.k, g.dag_id, m.moment, count(*) AS n
    FROM moments m JOIN grouped g ON g.k = m.k AND g.s <= m.moment AND m.moment < g.e GROUP BY ALL
)
SELECT dag_id, CAST(moment AS DATE) AS day, n AS peak, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY k, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
