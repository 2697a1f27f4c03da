"""Histories of the feeds: POI versions with their time span, and listing prices over the scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import col
from ..operators.relational import dedupe_rows
from ..sources.catalog import load_table
from ..sources.tables import read_source

POI_HISTORY_TABLE = "gold.poi_history"
SPAN_COLUMNS = ("valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------- POI versions

def merge_poi_history(load: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """The history after ``load`` is merged into the ``kept`` one.

    A version is a distinct whole row. It is valid from its updated_at until the next later
    updated_at of the same POI, so a late version shortens the one before it, and a repeated
    load changes nothing. Only ids and times are ordered; whole rows are not.
    """
    versions = load if kept is None else kept.drop(*SPAN_COLUMNS).unionByName(load)
    versions = dedupe_rows(versions)
    following = Window.partitionBy("poi").orderBy("since")
    spans = (
        versions.select(F.col("poi_id").alias("poi"), F.col("updated_at").alias("since"))
        .distinct()
        .withColumn("valid_to", F.lead("since").over(following))
    )
    same = F.col("poi_id").eqNullSafe(F.col("poi")) & F.col("updated_at").eqNullSafe(F.col("since"))
    return versions.join(spans, same).select(
        *[col(c) for c in versions.columns],
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def load_poi_history(load: DataFrame, kept: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Merge ``load`` into ``kept``, store the result as the history table and return it.

    A daily run passes the stored table as ``kept``; without it a new history begins.
    """
    return load_table(merge_poi_history(load, kept), POI_HISTORY_TABLE, root)


def run_poi_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Begin a history with the feed's backlog, then merge its latest day, as a daily run does."""
    feed = read_source(spark, source_dir, "data_services")
    latest = feed.agg(F.date_trunc("day", F.max("updated_at"))).first()[0]
    if latest is None:
        return load_poi_history(feed)
    recent = F.coalesce(F.col("updated_at") >= F.lit(latest), F.lit(False))
    return load_poi_history(feed.where(recent), load_poi_history(feed.where(~recent)))


# ---------------------------------------------------------------- listing prices

# The first amount of a price text: its digits in groups, its fraction and its unit.
AMOUNT_PATTERN = r"\$ *([0-9]+(?:[, ][0-9]{3}(?![0-9]))*)(?:\.([0-9]+))?([kKmM]?)"


def asking_price(price: Column) -> Column:
    """The first amount of a price text in whole dollars; NULL without one.

    '$1.2m' is 1200000, '$ 650 000' is 650000 and 'From $500,000 - $550,000' is 500000.
    """
    whole, fraction, unit = (F.regexp_extract(price, AMOUNT_PATTERN, group) for group in (1, 2, 3))
    dollars = F.regexp_replace(whole, "[, ]", "").try_cast("decimal(30,0)")
    millionths = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("bigint")
    factor = F.when(F.lower(unit) == "k", 1_000).when(F.lower(unit) == "m", 1_000_000).otherwise(1)
    cents_cut = F.floor(F.coalesce(millionths, F.lit(0)) * factor / F.lit(1_000_000).cast("decimal(7,0)"))
    return (dollars * factor + cents_cut).try_cast("bigint")


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Per listing: its first and last priced day with their prices, and how often the price changed.

    A day's price is the lowest of its rows; days without a price are skipped.
    """
    run_date = col("RunDate")
    day = F.when(run_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), run_date).try_cast("date")
    priced = listings.select("listing_id", day.alias("day"), asking_price(col("price")).alias("price"))
    days = priced.where("day is not null and price is not null").groupBy("listing_id", "day").agg(F.min("price").alias("price"))
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("day"))
    return days.withColumn("changed", F.coalesce(F.col("price") != before, F.lit(False))).groupBy("listing_id").agg(
        F.min("day").alias("first_date"),
        F.min_by("price", "day").alias("first_price"),
        F.max("day").alias("last_date"),
        F.max_by("price", "day").alias("last_price"),
        F.count_if("changed").alias("price_changes"),
    )


def run_listing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_price_history(read_source(spark, source_dir, "australian_property"))


# Expected result as DuckDB SQL over the source table, used by the tests.
POI_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM data_services),
spans AS (
    SELECT poi_id, updated_at, lead(updated_at) OVER (PARTITION BY poi_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT poi_id, updated_at FROM versions)
)
SELECT v.*, v.updated_at AS valid_from, s.valid_to, s.valid_to IS NULL AS is_current
FROM versions v JOIN spans s ON v.poi_id = s.poi_id AND v.updated_at = s.updated_at
"""
