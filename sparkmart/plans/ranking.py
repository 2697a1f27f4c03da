"""Every scraped place ranked by popularity over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_source

#: Leading bits by which values are put into ranges, so there are at most 64 * 2**11 ranges of either sign.
LEADING_BITS = 12


def ranked_values(values: DataFrame, value: str) -> DataFrame:
    """Distinct ``value``s with ``above`` and ``upto``: how many rows of ``values`` hold a larger one, and one at most as large.

    Rows are counted per value, values are cut into ordered ranges, and each range starts from the count of those before it. Only the
    ranges, whose number has a fixed bound, are put in order by one task.
    """
    size = F.abs(F.col(value).cast("decimal(20,0)"))
    exponent = F.when(size > 0, F.floor(F.log2(size.cast("double")))).otherwise(0)
    leading = F.floor(size.cast("double") / F.pow(F.lit(2.0), F.greatest(exponent - LEADING_BITS + 1, F.lit(0))))
    place = (exponent * (1 << LEADING_BITS + 1) + leading) * F.signum(F.col(value).cast("double"))
    counted = values.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("place", place.cast("long"))
    ranges = counted.groupBy(F.col("place").alias("range")).agg(F.sum("n").alias("held"))
    everything = Window.orderBy("range")
    ranges = ranges.select(
        "range",
        (F.sum("held").over(everything) - F.col("held")).alias("below"),
        F.sum("held").over(Window.partitionBy(F.lit(1))).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("place").orderBy(value))
    upto = F.col("below") + F.col("within")
    joined = counted.withColumn("within", within).join(ranges, F.col("place") == F.col("range"))
    return joined.select(value, (F.col("total") - upto).alias("above"), upto.alias("upto"), "total")


def place_popularity_rank(favorite_place: DataFrame) -> DataFrame:
    """One row per place: its largest popularity, its rank from the most popular, and the share of places that are at most as popular."""
    places = favorite_place.groupBy("place_id").agg(F.max("total_popular_time").alias("popular_time"))
    ranks = ranked_values(places, "popular_time").withColumnRenamed("popular_time", "of")
    return places.join(ranks, F.col("popular_time") == F.col("of"), "left").select(
        "place_id",
        "popular_time",
        (F.col("above") + 1).alias("popularity_rank"),
        (F.col("upto") / F.col("total")).alias("percentile"),
    )


def run_place_popularity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return place_popularity_rank(read_source(spark, source_dir, "favorite_place"))


# Expected result as DuckDB SQL over the source tables, used by the tests.
PLACE_POPULARITY_RANK_SQL = """
WITH places AS (SELECT place_id, max(total_popular_time) AS popular_time FROM favorite_place GROUP BY place_id),
ranked AS (
    SELECT place_id, rank() OVER (ORDER BY popular_time DESC) AS popularity_rank, cume_dist() OVER (ORDER BY popular_time) AS percentile
    FROM places WHERE popular_time IS NOT NULL
)
SELECT place_id, popular_time, popularity_rank, percentile FROM places LEFT JOIN ranked USING (place_id)
"""
