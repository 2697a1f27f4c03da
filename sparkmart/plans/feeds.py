"""Reports on the source feeds: a profile of every column, and how late POI versions arrive."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.columns import MISSING_VALUE_TOKENS, col
from ..sources.tables import read_source

# Source tables of the market and cleaning jobs.
PROFILED_TABLES = (
    "favorite_place", "demografi", "data_services", "australian_accident", "australian_property",
    "australian_population",
)


# ---------------------------------------------------------------- column profile

def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, missing-value texts and exact distinct values.

    All counts come from one aggregate over the table, combined map-side.
    """
    missing = ["", *MISSING_VALUE_TOKENS]
    counts = [F.count(F.lit(1)).alias("total")]
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        text = c.isin(missing) if isinstance(field.dataType, StringType) else F.lit(False)
        counts += [
            F.count_if(c.isNull()).alias(f"null_{i}"),
            F.count_if(text).alias(f"missing_{i}"),
            F.countDistinct(c).alias(f"distinct_{i}"),
        ]
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col("total").alias("total_rows"),
            F.col(f"null_{i}").alias("null_rows"),
            F.col(f"missing_{i}").alias("missing_text_rows"),
            F.col(f"distinct_{i}").alias("distinct_values"),
        )
        for i, name in enumerate(df.columns)
    ]
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def source_profile(spark: SparkSession, source_dir: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """The column profiles of the named source tables."""
    return reduce(DataFrame.unionByName, [column_profile(read_source(spark, source_dir, t), t) for t in tables])


# ---------------------------------------------------------------- delivery delay

# Shares of the arrived versions, in percent, whose delay is reported.
DELAY_PERCENTS = {"median_delay": 50, "p95_delay": 95}
MICROS = 1_000_000
HOUR = 3600 * MICROS


def feed_delivery_delay(data_services: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per feed source: its POI versions, those that arrived, and their median, 95th percentile and longest delay.

    A version is a distinct source, poi_id and updated_at; it arrives with its first delivery. The
    percentiles are exact. The hour that holds one is found from hourly counts, and only the delays of
    that hour are then put in order, so a large source is not sorted by one task.
    """
    versions = data_services.select("source", "poi_id", "updated_at").distinct()
    arrivals = deliveries.groupBy("poi_id", "updated_at").agg(F.min("arrived_at").alias("arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("updated_at")
    delays = (
        versions.join(arrivals, ["poi_id", "updated_at"], "left")
        .groupBy("source", delay.alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", F.floor(F.col("delay") / HOUR))
    )
    arrived = F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0))
    totals = delays.groupBy("source").agg(
        F.sum("n").alias("versions"), arrived.alias("arrived"), (F.max("delay") / MICROS).alias("max_delay")
    )
    hours = delays.where("delay is not null").groupBy("source", "hour").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("source").orderBy("hour")
    hours = hours.select(
        F.col("source").alias("of"),
        F.col("hour").alias("within"),
        F.sum("n").over(Window.partitionBy("source")).alias("arrived"),
        F.sum("n").over(so_far).alias("upto"),
        (F.sum("n").over(so_far) - F.col("n")).alias("before"),
    )
    hours = hours.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in DELAY_PERCENTS.values()])))
    rank = F.ceil(F.col("arrived") * F.col("percent") / F.lit(100).cast("decimal(3,0)"))
    wanted = hours.withColumn("rank", rank).where("before < rank and rank <= upto")
    ordered = Window.partitionBy("of", "percent").orderBy("delay")
    found = (
        delays.join(wanted, F.col("source").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("within")))
        .withColumn("reached", F.col("before") + F.sum("n").over(ordered))
        .where("reached >= rank")
        .groupBy("of")
        .agg(*[F.min(F.when(F.col("percent") == p, F.col("delay") / MICROS)).alias(c) for c, p in DELAY_PERCENTS.items()])
    )
    return totals.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "versions", "arrived", *DELAY_PERCENTS, "max_delay"
    )


def run_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_profile(spark, source_dir)


def run_feed_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_delivery_delay(
        read_source(spark, source_dir, "data_services"), read_source(spark, source_dir, "poi_deliveries")
    )


# Expected result as DuckDB SQL over the source tables, used by the tests.
FEED_DELIVERY_DELAY_SQL = """
WITH versions AS (SELECT DISTINCT source, poi_id, updated_at FROM data_services),
arrivals AS (
    SELECT poi_id, updated_at, min(arrived_at) AS arrived_at FROM poi_deliveries GROUP BY ALL
),
delays AS (
    SELECT source, (epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6 AS delay
    FROM versions LEFT JOIN arrivals USING (poi_id, updated_at)
)
SELECT source, count(*) AS versions, count(delay) AS arrived,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM delays GROUP BY source
"""
