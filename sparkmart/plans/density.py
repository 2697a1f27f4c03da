"""Retail POI density per district: retail points of interest per km2 of district area.

Every district of the ``district`` dimension is reported, with the number of retail
POIs (as kept by :func:`sparkmart.plans.market.retail_pois`) located in it and that
count divided by its area. A POI belongs to a district when its district and city
name match the district's, compared upper-cased and trimmed, with the city
abbreviation 'Kab.' read as 'KABUPATEN' (regency), as the POI feeds write it.
POIs that match no district are not counted; districts without an area (NULL or 0)
get a NULL density.

The POIs are counted per key before the join, so the join sees one row per key on
each side and a district holding a large share of the POIs is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import col
from ..sources.tables import read_source
from .market import data_services_extract, demografi_extract, market_datamart, retail_pois, ses_by_district
from .market_sql import MARKET_DATAMART_CORRECTED_SQL

# How the POI feeds abbreviate a regency in city names, and the full word.
REGENCY_ABBREVIATION = "KAB."
REGENCY = "KABUPATEN"


def place_key(c: Column) -> Column:
    """Upper-cased, trimmed place name."""
    return F.upper(F.trim(c))


def city_key(c: Column) -> Column:
    """Upper-cased, trimmed city name with a leading 'KAB.' written out as 'KABUPATEN'."""
    up = place_key(c)
    abbreviated = up.startswith(REGENCY_ABBREVIATION)
    rest = F.ltrim(F.substring(up, len(REGENCY_ABBREVIATION) + 1, 1 << 30))
    return F.when(abbreviated, F.concat(F.lit(REGENCY + " "), rest)).otherwise(up)


def district_poi_density(district: DataFrame, pois: DataFrame) -> DataFrame:
    """Per district: its attributes, the matching retail POI count and POIs per km2."""
    counts = (
        pois.where(col("district").isNotNull() & col("city").isNotNull())
        .groupBy(place_key(col("district")).alias("__d"), city_key(col("city")).alias("__c"))
        .agg(F.count(F.lit(1)).alias("retail_pois"))
    )
    keyed = district.select(
        "district_id", "district_name", "city", "province", "area_km2",
        place_key(col("district_name")).alias("__kd"), city_key(col("city")).alias("__kc"),
    )
    joined = keyed.join(counts, (F.col("__kd") == F.col("__d")) & (F.col("__kc") == F.col("__c")), "left")
    n = F.coalesce(F.col("retail_pois"), F.lit(0).cast("bigint"))
    area = F.col("area_km2")
    density = F.when(area.isNotNull() & (area != F.lit(0.0)), n / area)
    return joined.select(
        "district_id", "district_name", "city", "province", "area_km2",
        n.alias("retail_pois"), density.alias("pois_per_km2"),
    )


RANKING_SIZE = 20


def district_market_ranking(mart: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The ``k`` districts of a datamart with the most SES A population per retail POI.

    Districts without a name or without POIs have no ratio and are not ranked; ties
    are broken by district name. A bounded top-k: each task keeps at most ``k`` rows,
    and the rank is numbered over those ``k`` rows only.
    """
    ratio = F.col("total_ses_a") / F.col("total_poi")
    ranked = mart.where(F.col("kecamatan").isNotNull() & (F.col("total_poi") > F.lit(0))).select(
        "kecamatan", "total_ses_a", "total_poi", ratio.alias("ses_a_per_poi")
    )
    top = ranked.orderBy(F.col("ses_a_per_poi").desc(), F.col("kecamatan").asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("ses_a_per_poi").desc(), F.col("kecamatan").asc()))
    ).select("rank", "kecamatan", "total_ses_a", "total_poi", "ses_a_per_poi")


def run_district_market_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top districts of the corrected datamart, computed from the sources."""
    ses = ses_by_district(demografi_extract(read_source(spark, source_dir, "demografi")))
    pois = retail_pois(data_services_extract(read_source(spark, source_dir, "data_services")))
    return district_market_ranking(market_datamart(ses, pois, corrected=True))


def run_district_poi_density(spark: SparkSession, source_dir: str) -> DataFrame:
    pois = retail_pois(data_services_extract(read_source(spark, source_dir, "data_services")))
    return district_poi_density(read_source(spark, source_dir, "district"), pois)


# Expected results as DuckDB SQL over the source tables, used by the tests.
DISTRICT_POI_DENSITY_SQL = """
WITH pois AS (
    SELECT upper(trim(district)) AS d,
           CASE WHEN starts_with(upper(trim(city)), 'KAB.')
                THEN 'KABUPATEN ' || ltrim(substr(upper(trim(city)), 5))
                ELSE upper(trim(city)) END AS c
    FROM data_services
    WHERE source IS NOT NULL AND contains(tags, 'Retail')
      AND address IS NOT NULL
      AND address NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                          '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND district NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                           '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                       '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
counts AS (SELECT d, c, count(*) AS n FROM pois GROUP BY d, c)
SELECT k.district_id, k.district_name, k.city, k.province, k.area_km2,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS retail_pois,
       CASE WHEN k.area_km2 IS NOT NULL AND k.area_km2 <> 0 THEN coalesce(counts.n, 0) / k.area_km2 END AS pois_per_km2
FROM district k
LEFT JOIN counts
  ON counts.d = upper(trim(k.district_name))
 AND counts.c = CASE WHEN starts_with(upper(trim(k.city)), 'KAB.')
                     THEN 'KABUPATEN ' || ltrim(substr(upper(trim(k.city)), 5))
                     ELSE upper(trim(k.city)) END
"""

DISTRICT_MARKET_RANKING_SQL = f"""
WITH mart AS ({MARKET_DATAMART_CORRECTED_SQL}),
ranked AS (
    SELECT kecamatan, total_ses_a, total_poi, total_ses_a / total_poi AS ses_a_per_poi
    FROM mart WHERE kecamatan IS NOT NULL AND total_poi > 0
)
SELECT CAST(row_number() OVER (ORDER BY ses_a_per_poi DESC, kecamatan) AS INTEGER) AS rank,
       kecamatan, total_ses_a, total_poi, ses_a_per_poi
FROM ranked
ORDER BY ses_a_per_poi DESC, kecamatan
LIMIT {RANKING_SIZE}
"""
