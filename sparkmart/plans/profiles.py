"""Summaries of the cleaned Australian tables.

* ``accident_speed_profile``: road fatalities and crashes per state and cleaned speed
  limit, over every cleaned accident row (speed limit 0 means unknown).
* ``listing_price_by_suburb``: listings, priced listings and the mean cleaned price per
  suburb, state and run date, after exact copies are removed; a price of 0 (no
  readable price) is not a price.

State and suburb names are compared upper-cased and trimmed, since their case and
spacing vary between rows. Both are aggregates with map-side combine; the crash count
is an exact distinct count, planned by Spark as a two-level aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import col
from ..operators.relational import dedupe_rows
from ..sources.tables import read_source
from .cleaning import clean_accidents, clean_properties


def _name_key(c: Column) -> Column:
    return F.upper(F.trim(c))


def accident_speed_profile(cleaned_accidents: DataFrame) -> DataFrame:
    """Fatalities (rows) and crashes (distinct crash_id) per state and speed limit."""
    return cleaned_accidents.groupBy(
        _name_key(col("state")).alias("state"), col("speed_limit").alias("speed_limit")
    ).agg(
        F.count(F.lit(1)).alias("fatalities"),
        F.countDistinct(col("crash_id")).alias("crashes"),
    )


def listing_price_by_suburb(cleaned_properties: DataFrame) -> DataFrame:
    """Listings, priced listings and mean price per suburb, state and run date."""
    listings = dedupe_rows(cleaned_properties.drop("extracted_at"))
    priced = F.when(col("price") > F.lit(0), col("price"))
    return listings.groupBy(
        _name_key(col("suburb")).alias("suburb"),
        _name_key(col("state")).alias("state"),
        col("RunDate").alias("run_date"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(priced).alias("priced_listings"),
        F.avg(priced.cast("double")).alias("mean_price"),
    )


def run_accident_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return accident_speed_profile(clean_accidents(read_source(spark, source_dir, "australian_accident")))


def run_listing_price_by_suburb(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_price_by_suburb(clean_properties(read_source(spark, source_dir, "australian_property")))


# Expected results as DuckDB SQL over the source tables, used by the tests.
ACCIDENT_SPEED_PROFILE_SQL = """
SELECT upper(trim(state)) AS state,
       COALESCE(TRY_CAST(regexp_replace(speed_limit, '[^0-9]', '', 'g') AS BIGINT), 0) AS speed_limit,
       CAST(count(*) AS BIGINT) AS fatalities,
       CAST(count(DISTINCT crash_id) AS BIGINT) AS crashes
FROM australian_accident
GROUP BY 1, 2
"""

LISTING_PRICE_BY_SUBURB_SQL = """
WITH listings AS (
    SELECT DISTINCT listing_id,
           COALESCE(TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT), 0) AS price,
           lower(listing_agency) AS listing_agency,
           CAST(strptime(RunDate, '%Y-%m-%d') AS TIMESTAMP) AS run_date,
           property_type, bedrooms, bathrooms, parking_spaces, suburb, state, postcode,
           description, scraped_at
    FROM australian_property
)
SELECT upper(trim(suburb)) AS suburb, upper(trim(state)) AS state, run_date,
       CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE price > 0) AS BIGINT) AS priced_listings,
       avg(price) FILTER (WHERE price > 0) AS mean_price
FROM listings
GROUP BY 1, 2, 3
"""
