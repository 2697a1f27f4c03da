"""Expected results of the market queries, stated as DuckDB SQL over the source tables.

Each constant is an independent statement of what the matching job returns, run by
the tests against the same Parquet tables registered as views under their names.
"""

from __future__ import annotations

from ..operators.columns import MISSING_VALUE_TOKENS


def _null_if_missing(column: str) -> str:
    """DuckDB expression: NULL for an empty string or a missing-value token."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in ("",) + MISSING_VALUE_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"


FAVORITE_PLACE_EXTRACT_SQL = """
SELECT * FROM favorite_place
WHERE total_popular_time >= 1000
  AND search_string IN ('restoran Surabaya', 'perbelanjaan Surabaya')
"""

POPULAR_CATEGORIES_SQL = f"""
WITH e AS (
    SELECT {_null_if_missing('categories_0')} AS categories_0, total_popular_time
    FROM ({FAVORITE_PLACE_EXTRACT_SQL}) x
)
SELECT categories_0, CAST(COALESCE(SUM(total_popular_time), 0) AS BIGINT) AS total_popular_time
FROM e WHERE categories_0 IS NOT NULL
GROUP BY categories_0
ORDER BY total_popular_time DESC, categories_0
"""

DATA_SERVICES_EXTRACT_SQL = """
SELECT * FROM data_services
WHERE source IS NOT NULL AND contains(tags, 'Retail')
"""

RETAIL_POIS_SQL = f"""
WITH e AS (
    SELECT poi_id,
           {_null_if_missing('poi_name')} AS poi_name,
           {_null_if_missing('category')} AS category,
           {_null_if_missing('tags')} AS tags,
           {_null_if_missing('source')} AS source,
           {_null_if_missing('address')} AS address,
           {_null_if_missing('district')} AS district,
           {_null_if_missing('city')} AS city,
           {_null_if_missing('province')} AS province,
           latitude, longitude, updated_at
    FROM ({DATA_SERVICES_EXTRACT_SQL}) x
)
SELECT * FROM e WHERE address IS NOT NULL
"""

SES_BY_DISTRICT_SQL = f"""
WITH e AS (
    SELECT {_null_if_missing('lls2020_prov')} AS p,
           {_null_if_missing('lls2020_kabkot')} AS k,
           {_null_if_missing('lls2020_kec')} AS d,
           first_sen19_pop_a AS a
    FROM demografi
)
SELECT p AS "Provinsi", k AS "Kab/Kota", d AS "Kecamatan",
       CAST(COALESCE(SUM(a), 0) AS BIGINT) AS "Total_SES_A"
FROM e
WHERE p IS NOT NULL AND k IS NOT NULL AND d IS NOT NULL
GROUP BY p, k, d
ORDER BY "Total_SES_A" DESC, 1, 2, 3
"""

MARKET_DATAMART_SQL = f"""
WITH s AS ({SES_BY_DISTRICT_SQL}),
     p AS ({RETAIL_POIS_SQL}),
     ses AS (SELECT "Kecamatan" AS kecamatan, SUM("Total_SES_A") AS t FROM s GROUP BY 1),
     poi AS (SELECT upper(district) AS kecamatan, COUNT(poi_name) AS n FROM p GROUP BY district)
SELECT COALESCE(ses.kecamatan, poi.kecamatan) AS kecamatan,
       CAST(COALESCE(ses.t, 0) AS BIGINT) AS total_ses_a,
       CAST(COALESCE(poi.n, 0) AS BIGINT) AS total_poi
FROM ses FULL OUTER JOIN poi ON ses.kecamatan = poi.kecamatan
ORDER BY kecamatan ASC NULLS LAST, total_ses_a, total_poi
"""

MARKET_DATAMART_CORRECTED_SQL = f"""
WITH s AS ({SES_BY_DISTRICT_SQL}),
     p AS ({RETAIL_POIS_SQL}),
     ses AS (SELECT upper("Kecamatan") AS kecamatan, SUM("Total_SES_A") AS t FROM s GROUP BY 1),
     poi AS (SELECT upper(district) AS kecamatan, COUNT(poi_name) AS n FROM p GROUP BY 1)
SELECT COALESCE(ses.kecamatan, poi.kecamatan) AS kecamatan,
       CAST(COALESCE(ses.t, 0) AS BIGINT) AS total_ses_a,
       CAST(COALESCE(poi.n, 0) AS BIGINT) AS total_poi
FROM ses FULL OUTER JOIN poi ON ses.kecamatan = poi.kecamatan
ORDER BY kecamatan ASC NULLS LAST, total_ses_a, total_poi
"""

MARKET_POTENTIAL_ETL_SQL = f"""
SELECT 'favorite_place' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows FROM ({POPULAR_CATEGORIES_SQL}) a
UNION ALL
SELECT 'demografi', CAST(COUNT(*) AS BIGINT) FROM ({SES_BY_DISTRICT_SQL}) b
UNION ALL
SELECT 'data_services', CAST(COUNT(*) AS BIGINT) FROM ({RETAIL_POIS_SQL}) c
"""

LATEST_POI_VERSIONS_SQL = """
SELECT poi_id, poi_name, category, tags, source, address, district, city, province,
       latitude, longitude, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY poi_id
        ORDER BY updated_at DESC NULLS LAST, poi_name DESC NULLS LAST, category DESC NULLS LAST,
                 tags DESC NULLS LAST, source DESC NULLS LAST, address DESC NULLS LAST,
                 district DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM data_services
) WHERE rn = 1
"""

FAVORITE_PLACE_LATEST_SQL = """
SELECT place_id, title, search_string, categories_0, categories_1, total_popular_time, total_score,
       reviews_count, address, neighborhood, city, location_lat, location_lng, scraped_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY place_id
        ORDER BY scraped_at DESC NULLS LAST, search_string DESC NULLS LAST, title DESC NULLS LAST,
                 categories_0 DESC NULLS LAST, categories_1 DESC NULLS LAST,
                 total_popular_time DESC NULLS LAST, total_score DESC NULLS LAST,
                 reviews_count DESC NULLS LAST, address DESC NULLS LAST, neighborhood DESC NULLS LAST,
                 city DESC NULLS LAST, location_lat DESC NULLS LAST, location_lng DESC NULLS LAST) AS rn
    FROM favorite_place
) WHERE rn = 1
"""

# The corrected mart with the retail POIs taken from the latest version of each POI:
# the POI statement reads the latest versions in place of the raw feed.
MARKET_DATAMART_DEDUPLICATED_SQL = (
    MARKET_DATAMART_CORRECTED_SQL.replace(
        RETAIL_POIS_SQL,
        RETAIL_POIS_SQL.replace("FROM data_services", f"FROM ({LATEST_POI_VERSIONS_SQL}) latest"),
    )
)

DEMOGRAFI_EXTRACT_SQL = """
SELECT lls2020_prov AS "Provinsi", lls2020_kabkot AS "Kab/Kota", lls2020_kec AS "Kecamatan",
       lls2020_desa AS "Desa/Kelurahan", first_d19_jumlah_pen AS "Jumlah_Penduduk",
       first_d19_u15 AS "Jumlah_Usia_15-19_tahun", first_d19_u20 AS "Jumlah_Usia_20-24_tahun",
       first_d19_u25 AS "Jumlah_Usia_25-29_tahun", first_d19_u30 AS "Jumlah_Usia_30-34_tahun",
       first_d19_u35 AS "Jumlah_Usia_35-39_tahun", first_d19_u40 AS "Jumlah_Usia_40-44_tahun",
       first_d19_pelajar_ma AS "Jumlah_Pelajar&Mahasiswa", first_d19_aparatur_p AS "Jumlah_Pekerja_ASN",
       first_d19_tenaga_pen AS "Jumlah_Pekerja_Pengajar", first_d19_wiraswasta AS "Jumlah_Pekerja_Wiraswasta",
       first_d19_tenaga_kes AS "Jumlah_Pekerja_Nakes", first_d19_pensiunan AS "Jumlah_Pensiunan",
       first_d19_lainnya AS "Jumlah_Pekerjaan_Lainnya", first_lls2021_avg_income AS "Pendapatan_Rata_Rata",
       first_lls2021_avg_expend AS "Pengeluaran_Rata_Rata", first_sen19_pop_a AS "Jumlah_SES_A",
       first_sen19_pop_a1 AS "Jumlah_SES_A1", first_sen19_pop_a2 AS "Jumlah_SES_A2",
       first_sen19_pop_b AS "Jumlah_SES_B", "WKT"
FROM demografi
"""

RETAIL_POIS_BY_CATEGORY_SQL = f"""
WITH latest_retail AS (
    {RETAIL_POIS_SQL.replace("FROM data_services", f"FROM ({LATEST_POI_VERSIONS_SQL}) latest")}
)
SELECT upper(trim(province)) AS province, upper(trim(category)) AS category,
       CAST(count(*) AS BIGINT) AS retail_pois
FROM latest_retail
WHERE province IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""

POI_COORDINATE_QUALITY_SQL = """
SELECT source,
       CAST(count(*) AS BIGINT) AS pois,
       CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR latitude = 0.0 OR longitude = 0.0)
            AS BIGINT) AS without_coordinates,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR latitude = 0.0 OR longitude = 0.0)
           / count(*) AS share_without_coordinates
FROM data_services
GROUP BY source
"""
