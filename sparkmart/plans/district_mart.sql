-- District datamart: SES A total beside the retail POI count per district.
-- demografi holds the SES totals per province, city and district; data_services
-- holds the retail POIs. POIs are grouped by their raw district and keyed by its
-- upper-cased text. NULL districts sort last, as in the warehouse database.
WITH ses AS (
    SELECT kecamatan, SUM(total_ses_a) AS total_ses_a
    FROM demografi
    GROUP BY kecamatan
),
poi AS (
    SELECT UPPER(district) AS kecamatan, COUNT(poi_name) AS total_poi
    FROM data_services
    GROUP BY district
)
SELECT
    COALESCE(ses.kecamatan, poi.kecamatan) AS kecamatan,
    COALESCE(ses.total_ses_a, 0) AS total_ses_a,
    COALESCE(poi.total_poi, 0) AS total_poi
FROM ses
FULL OUTER JOIN poi ON ses.kecamatan = poi.kecamatan
ORDER BY kecamatan ASC NULLS LAST, total_ses_a, total_poi
