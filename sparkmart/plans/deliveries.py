"""POI deliveries matched with the POI version that was valid when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import staged
from ..operators.timeline import DAY, running_values
from ..sources.tables import read_source


def delivery_version_match(deliveries: DataFrame, data_services: DataFrame) -> DataFrame:
    """Per delivery: the version valid at its arrival, and how many newer ones than its own there were by then.

    Versions and the times that deliveries ask about are put on one time line per POI, where each time learns the
    latest version and the number of versions up to it. No delivery is paired with the versions of its POI,
    and times that many deliveries share are on the line once.
    """
    asked = F.explode(F.array(F.unix_micros("updated_at"), F.unix_micros("arrived_at"))).alias("at")
    times = deliveries.select("poi_id", asked).where("at IS NOT NULL").withColumn("versions", F.lit(0))
    versions = data_services.select("poi_id", F.unix_micros("updated_at").alias("at"), F.lit(1).alias("versions"))
    points = times.union(versions).groupBy("poi_id", "at").agg(F.max("versions").alias("versions"))
    points = points.withColumn("valid", F.when(F.col("versions") == 1, F.col("at")))
    known = staged(running_values(points, ["poi_id"], "at", ["versions"], ["valid"], DAY), "version-times")

    def by(name: str) -> DataFrame:
        return known.select(*[F.col(c).alias(f"{name}_{c}") for c in known.columns])

    def same(name: str, column: str):
        return (F.col("poi_id") == F.col(f"{name}_poi_id")) & (F.unix_micros(column) == F.col(f"{name}_at"))

    matched = deliveries.join(by("own"), same("own", "updated_at"), "left").join(by("then"), same("then", "arrived_at"), "left")
    newer = F.greatest(F.col("then_versions") - F.col("own_versions"), F.lit(0))
    return matched.select(
        "delivery_id",
        "poi_id",
        "updated_at",
        "arrived_at",
        F.timestamp_micros("then_valid").alias("valid_updated_at"),
        F.when(F.col("arrived_at").isNotNull(), newer).alias("versions_behind"),
    )


def run_delivery_version_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_version_match(
        read_source(spark, source_dir, "poi_deliveries"), read_source(spark, source_dir, "data_services")
    )


# Expected result as DuckDB SQL over the source tables, used by the tests.
DELIVERY_VERSION_MATCH_SQL = """
WITH versions AS (SELECT DISTINCT poi_id, updated_at FROM data_services)
SELECT delivery_id, poi_id, updated_at, arrived_at,
       (SELECT max(v.updated_at) FROM versions v WHERE v.poi_id = d.poi_id AND v.updated_at <= d.arrived_at)
           AS valid_updated_at,
       CASE WHEN arrived_at IS NOT NULL THEN
           (SELECT count(*) FROM versions v
            WHERE v.poi_id = d.poi_id AND v.updated_at > d.updated_at AND v.updated_at <= d.arrived_at)
       END AS versions_behind
FROM poi_deliveries d
"""
