"""Expected results of the cleaning queries, stated as DuckDB SQL over the source tables.

The load stamp is a run parameter, so these statements are templates: format them
with ``at`` as UTC text 'yyyy-MM-dd HH:mm:ss'.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _digits_long(c: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS BIGINT), 0)"


def _count(c: str) -> str:
    t = f"regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    whole = (
        f"TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)"
    )
    scaled = f"TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT)"
    return (
        f"COALESCE(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') "
        f"THEN CASE WHEN regexp_matches({t}, '[eE]') THEN {scaled} ELSE {whole} END END, 0)"
    )


def _measure(c: str) -> str:
    t = f"regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"COALESCE(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def _dash(c: str) -> str:
    return f"CASE WHEN {c} = '-' THEN '0' ELSE {c} END"


_ACCIDENT_KEPT = (
    "crash_id, state, month, year, dayweek, crash_time, crash_type, bus_involvement, "
    "articulated_truck_involvement, speed_limit, road_user, gender, age, christmas_period, "
    "easter_period, age_group, day_of_week, time_of_day"
)

CLEAN_ACCIDENTS_SQL_TEMPLATE = f"""
SELECT crash_id, state, month, year, dayweek, crash_time, crash_type, bus_involvement,
       articulated_truck_involvement, {_digits_long('speed_limit')} AS speed_limit, road_user, gender,
       age, christmas_period, easter_period, age_group, day_of_week, time_of_day,
       '{{at}}' AS extracted_at
FROM australian_accident
"""

CLEAN_ACCIDENTS_CORRECTED_SQL_TEMPLATE = f"""
SELECT crash_id, state, month, year, dayweek, crash_time, crash_type, bus_involvement,
       articulated_truck_involvement, {_digits_long('speed_limit')} AS speed_limit, road_user, gender,
       age, christmas_period, easter_period, age_group, day_of_week, time_of_day,
       '{{at}}' AS extracted_at
FROM (SELECT DISTINCT {_ACCIDENT_KEPT} FROM australian_accident) d
WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in _ACCIDENT_KEPT.split(','))}
"""

CLEAN_PROPERTIES_SQL_TEMPLATE = f"""
SELECT listing_id, {_digits_long('price')} AS price, lower(listing_agency) AS listing_agency,
       CAST(strptime(RunDate, '%Y-%m-%d') AS TIMESTAMP) AS RunDate, property_type, bedrooms,
       bathrooms, parking_spaces, suburb, state, postcode, description, scraped_at,
       '{{at}}' AS extracted_at
FROM australian_property
"""

_POPULATION_BODY = """
SELECT * FROM australian_population
WHERE row_no NOT IN (SELECT row_no FROM australian_population ORDER BY row_no DESC LIMIT 6)
"""

CLEAN_POPULATION_SQL_TEMPLATE = f"""
SELECT row_no,
       {_measure(_dash('code'))} AS code,
       {_measure(_dash('label'))} AS label,
       {_measure(_dash('year'))} AS year,
       {_count(_dash('persons_no'))} AS persons_no,
       {_count(_dash('males_no'))} AS males_no,
       {_count(_dash('females_no'))} AS females_no,
       {_measure(_dash('working_age_population_pct'))} AS working_age_population_pct,
       {_measure(_dash('population_density_per_km2'))} AS population_density_per_km2,
       {_measure(_dash('median_age_years'))} AS median_age_years,
       {_measure(_dash('total_fertility_rate'))} AS total_fertility_rate,
       {_count(_dash('dwellings_no'))} AS dwellings_no,
       '{{at}}' AS extracted_at
FROM ({_POPULATION_BODY}) b
"""

CLEAN_POPULATION_CORRECTED_SQL_TEMPLATE = f"""
SELECT row_no,
       {_dash('code')} AS code,
       {_dash('label')} AS label,
       {_dash('year')} AS year,
       {_count(_dash('persons_no'))} AS persons_no,
       {_count(_dash('males_no'))} AS males_no,
       {_count(_dash('females_no'))} AS females_no,
       {_measure(_dash('working_age_population_pct'))} AS working_age_population_pct,
       {_measure(_dash('population_density_per_km2'))} AS population_density_per_km2,
       {_measure(_dash('median_age_years'))} AS median_age_years,
       {_measure(_dash('total_fertility_rate'))} AS total_fertility_rate,
       {_count(_dash('dwellings_no'))} AS dwellings_no,
       '{{at}}' AS extracted_at
FROM ({_POPULATION_BODY}) b
"""

AUSTRALIAN_CLEANING_ETL_SQL = f"""
SELECT 'australian_accident' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM australian_accident
UNION ALL
SELECT 'australian_property', CAST(count(*) AS BIGINT) FROM australian_property
UNION ALL
SELECT 'australian_population', CAST(count(*) AS BIGINT) FROM ({_POPULATION_BODY}) b
"""
