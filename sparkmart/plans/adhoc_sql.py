"""Expected results of the copy, ingest and ad hoc queries, as DuckDB SQL over the source tables."""

from __future__ import annotations

DISTRICT_COPY_REPORT_SQL = """
SELECT 'etl_airflow.district' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       '<b>Total Rows</b>: <i>' || count(*) || ' rows</i><br>' AS message
FROM district
"""

SQL_TEXT_QUERY_SQL = "SELECT * FROM district"

BRONZE_INGEST_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows, 'loaded' AS status FROM {t}"
    for t in (
        "district", "demografi", "data_services", "favorite_place", "australian_accident",
        "australian_property", "australian_population", "dag_runs", "task_instances",
    )
)

INSPECT_TABLE_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS ordinal, column_name AS col_name,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
           ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE favorite_place)
"""

# An empty string comes back from CSV as NULL; every other value is unchanged.
CSV_ROUND_TRIP_SQL = """
SELECT poi_id, nullif(poi_name, '') AS poi_name, nullif(category, '') AS category,
       nullif(tags, '') AS tags, nullif(source, '') AS source, nullif(address, '') AS address,
       nullif(district, '') AS district, nullif(city, '') AS city, nullif(province, '') AS province,
       latitude, longitude, updated_at
FROM data_services
"""
