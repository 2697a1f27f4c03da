"""Market-potential ETL and the district datamart.

Three source tables feed the mart:

* ``favorite_place``: scraped map places. The extract keeps busy restaurant and
  shopping places; the transform totals popularity per first category.
* ``demografi``: one row per village. The extract picks and renames 25 census
  columns; the transform totals the SES A population (socio-economic class A) per
  province, city and district.
* ``data_services``: points of interest (POIs). The extract keeps sourced retail POIs;
  the transform drops those without an address.

The datamart puts, per district, the SES A total beside the number of retail POIs.
By default it groups POIs by their raw district text and only then upper-cases the
key, so case variants of one district give separate rows that each repeat the SES
total; ``corrected=True`` upper-cases both keys before grouping.

Every extract filter is a plain predicate on the scan, so Parquet (or a JDBC source)
receives it as a pushed filter. Aggregations run before the join, which therefore
joins two frames with one row per district; a district holding a large share of POIs
is combined map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import col, null_missing_tokens, select_rename
from ..operators.relational import (
    filter_any_of,
    filter_contains,
    filter_not_null,
    filter_present,
    filter_threshold,
    full_outer_merge,
    group_count_non_null,
    group_sum,
    latest_per_key,
    sort_asc_nulls_last,
    sort_desc_nulls_last,
)
from ..session import fresh_folder
from ..sources.catalog import ensure_namespace, load_table
from ..sources.files import csv_scan, csv_sink
from ..sources.sql import sql_file
from ..sources.tables import read_source
from .manifest import DEFAULT_PARALLEL_CHAINS, run_chains

# Layer names of the warehouse.
MARKET_NAMESPACE = "final_etl_airflow"
MART_TABLE = "gold.final_project_result"

# Job folder of the staged CSV copies.
MARKET_STAGING = "market_staging"

# Extract rule for favorite_place: busy places found by these two searches (exact text).
POPULAR_TIME_MIN = 1000
SEARCH_STRINGS = ("restoran Surabaya", "perbelanjaan Surabaya")

# Extract rule for data_services: POIs whose tags contain this text, case-sensitively.
RETAIL_TAG = "Retail"

# Census columns of demografi and their names in the extract, in output order.
DEMOGRAFI_COLUMNS = (
    ("lls2020_prov", "Provinsi"),
    ("lls2020_kabkot", "Kab/Kota"),
    ("lls2020_kec", "Kecamatan"),
    ("lls2020_desa", "Desa/Kelurahan"),
    ("first_d19_jumlah_pen", "Jumlah_Penduduk"),
    ("first_d19_u15", "Jumlah_Usia_15-19_tahun"),
    ("first_d19_u20", "Jumlah_Usia_20-24_tahun"),
    ("first_d19_u25", "Jumlah_Usia_25-29_tahun"),
    ("first_d19_u30", "Jumlah_Usia_30-34_tahun"),
    ("first_d19_u35", "Jumlah_Usia_35-39_tahun"),
    ("first_d19_u40", "Jumlah_Usia_40-44_tahun"),
    ("first_d19_pelajar_ma", "Jumlah_Pelajar&Mahasiswa"),
    ("first_d19_aparatur_p", "Jumlah_Pekerja_ASN"),
    ("first_d19_tenaga_pen", "Jumlah_Pekerja_Pengajar"),
    ("first_d19_wiraswasta", "Jumlah_Pekerja_Wiraswasta"),
    ("first_d19_tenaga_kes", "Jumlah_Pekerja_Nakes"),
    ("first_d19_pensiunan", "Jumlah_Pensiunan"),
    ("first_d19_lainnya", "Jumlah_Pekerjaan_Lainnya"),
    ("first_lls2021_avg_income", "Pendapatan_Rata_Rata"),
    ("first_lls2021_avg_expend", "Pengeluaran_Rata_Rata"),
    ("first_sen19_pop_a", "Jumlah_SES_A"),
    ("first_sen19_pop_a1", "Jumlah_SES_A1"),
    ("first_sen19_pop_a2", "Jumlah_SES_A2"),
    ("first_sen19_pop_b", "Jumlah_SES_B"),
    ("WKT", "WKT"),
)

SES_KEYS = ("Provinsi", "Kab/Kota", "Kecamatan")

# The mart statement kept as SQL text, read at run time.
DATAMART_SQL_FILE = Path(__file__).with_name("district_mart.sql")


# ---------------------------------------------------------------- favorite_place

def favorite_place_extract(favorite_place: DataFrame) -> DataFrame:
    """Busy restaurant and shopping places, all columns, repeats kept."""
    busy = filter_threshold(favorite_place, "total_popular_time", POPULAR_TIME_MIN)
    return filter_any_of(busy, "search_string", SEARCH_STRINGS)


def popular_categories(extracted: DataFrame) -> DataFrame:
    """Total popular time per first category, highest first.

    Missing categories (NULL, empty or a missing-value token) are dropped; categories
    are compared exactly.
    """
    cleaned = null_missing_tokens(extracted.select("categories_0", "total_popular_time"))
    totals = group_sum(cleaned, ["categories_0"], "total_popular_time")
    return sort_desc_nulls_last(totals, "total_popular_time", ["categories_0"])


# ---------------------------------------------------------------- demografi

def demografi_extract(demografi: DataFrame) -> DataFrame:
    """The 25 census columns under their report names."""
    return select_rename(demografi, DEMOGRAFI_COLUMNS)


def ses_by_district(extracted: DataFrame) -> DataFrame:
    """SES A population per province, city and district, highest total first.

    Missing-value tokens become NULL first; groups with a missing key are dropped and
    an all-missing group sums to 0.
    """
    keys = list(SES_KEYS)
    cleaned = null_missing_tokens(extracted.select(*[col(k) for k in keys], col("Jumlah_SES_A")))
    totals = group_sum(cleaned, keys, "Jumlah_SES_A", out="Total_SES_A")
    return sort_desc_nulls_last(totals, "Total_SES_A", keys)


# ---------------------------------------------------------------- data_services

def data_services_extract(data_services: DataFrame) -> DataFrame:
    """Sourced retail POIs, all columns, repeats kept."""
    sourced = filter_not_null(data_services, "source")
    return filter_contains(sourced, "tags", RETAIL_TAG)


def retail_pois(extracted: DataFrame) -> DataFrame:
    """Retail POIs with an address, after missing-value tokens became NULL."""
    return filter_present(null_missing_tokens(extracted), "address")


# ---------------------------------------------------------------- datamart

def market_datamart(ses: DataFrame, pois: DataFrame, corrected: bool = False) -> DataFrame:
    """Per district: SES A total and retail POI count, ordered by district, NULL last.

    ``ses`` has columns Kecamatan and Total_SES_A; ``pois`` has district and poi_name.
    By default the SES side groups by the exact district and the POI side by the raw
    district, keyed by its upper-cased text. Corrected, both group by the upper-cased
    key. The sides are joined full outer; missing totals are 0.
    """
    if corrected:
        ses_side = ses.groupBy(F.upper(col("Kecamatan")).alias("kecamatan")).agg(
            F.sum(col("Total_SES_A")).alias("total_ses_a")
        )
        poi_side = pois.groupBy(F.upper(col("district")).alias("poi_key")).agg(
            F.count(col("poi_name")).alias("total_poi")
        )
    else:
        ses_side = ses.groupBy(col("Kecamatan").alias("kecamatan")).agg(
            F.sum(col("Total_SES_A")).alias("total_ses_a")
        )
        poi_side = group_count_non_null(
            pois, "district", "poi_name", out="total_poi", key_out="poi_key", key_after=F.upper(F.col("__key"))
        )
    merged = full_outer_merge(
        ses_side, poi_side, "kecamatan", "poi_key", "kecamatan",
        defaults={"total_ses_a": 0, "total_poi": 0},
    )
    typed = merged.select(
        F.col("kecamatan"),
        F.col("total_ses_a").cast("bigint").alias("total_ses_a"),
        F.col("total_poi").cast("bigint").alias("total_poi"),
    )
    return sort_asc_nulls_last(typed, "kecamatan", ["total_ses_a", "total_poi"])


def market_datamart_from_sql_file(
    spark: SparkSession, ses: DataFrame, pois: DataFrame, path: str | Path = DATAMART_SQL_FILE
) -> DataFrame:
    """The default datamart, from the statement in a ``.sql`` file.

    The staged tables are registered under the unqualified names the file uses:
    ``demografi`` for the SES totals and ``data_services`` for the retail POIs.
    """
    return sql_file(spark, path, {"demografi": ses, "data_services": pois})


# ---------------------------------------------------------------- jobs

def load_mart_inputs(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the SES totals and retail POIs into the warehouse and return frames over these loads.

    The two loads are independent and run side by side.
    """
    ensure_namespace(spark, MARKET_NAMESPACE)
    frames = {
        "demografi": lambda: ses_by_district(demografi_extract(read_source(spark, source_dir, "demografi"))),
        "data_services": lambda: retail_pois(data_services_extract(read_source(spark, source_dir, "data_services"))),
    }
    outcomes = run_chains(
        list(frames), lambda t: load_table(frames[t](), f"{MARKET_NAMESPACE}.{t}", root), parallel=2
    )
    for _, _, error in outcomes:
        if error is not None:
            raise error
    return outcomes[0][1], outcomes[1][1]


def rebuild_datamart(ses: DataFrame, pois: DataFrame, corrected: bool = False, root: str | None = None) -> DataFrame:
    """Rebuild the mart table from loaded SES totals and POIs and return this load of it, sorted."""
    mart = load_table(market_datamart(ses, pois, corrected), MART_TABLE, root)
    return sort_asc_nulls_last(mart, "kecamatan", ["total_ses_a", "total_poi"])


def run_market_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the mart inputs from ``source_dir`` and rebuild the default datamart."""
    return rebuild_datamart(*load_mart_inputs(spark, source_dir))


def run_market_datamart_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the mart inputs from ``source_dir`` and rebuild the datamart with upper-cased keys."""
    return rebuild_datamart(*load_mart_inputs(spark, source_dir), corrected=True)


def run_market_datamart_sql_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the mart inputs and run the mart statement from its ``.sql`` file."""
    return market_datamart_from_sql_file(spark, *load_mart_inputs(spark, source_dir))


def run_favorite_place_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the favorite_place extract as CSV and return its rows."""
    return staged_extract(spark, source_dir, "favorite_place", fresh_folder(spark, MARKET_STAGING))


def run_popular_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and load the category totals and return this load of them, sorted."""
    totals = market_chain(spark, source_dir, "favorite_place", fresh_folder(spark, MARKET_STAGING))
    return sort_desc_nulls_last(totals, "total_popular_time", ["categories_0"])


def run_demografi_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return demografi_extract(read_source(spark, source_dir, "demografi"))


def run_ses_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return ses_by_district(run_demografi_extract(spark, source_dir))


def run_data_services_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the data_services extract as CSV and return its rows."""
    return staged_extract(spark, source_dir, "data_services", fresh_folder(spark, MARKET_STAGING))


def run_retail_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and load the retail POIs and return this load of them."""
    return market_chain(spark, source_dir, "data_services", fresh_folder(spark, MARKET_STAGING))


# ---------------------------------------------------------------- the manifest ETL

@dataclass(frozen=True)
class MarketChain:
    """Extract and transform of one manifest table."""

    extract: Callable[[DataFrame], DataFrame]
    transform: Callable[[DataFrame], DataFrame]


MARKET_CHAINS: dict[str, MarketChain] = {
    "favorite_place": MarketChain(favorite_place_extract, popular_categories),
    "demografi": MarketChain(demografi_extract, ses_by_district),
    "data_services": MarketChain(data_services_extract, retail_pois),
}

MARKET_MANIFEST = ("favorite_place", "demografi", "data_services")


class ChainFailure(RuntimeError):
    """One or more manifest chains failed; ``report`` holds the per-table outcome."""

    def __init__(self, message: str, report: list[tuple[str, int | None]]):
        super().__init__(message)
        self.report = report


def staged_extract(spark: SparkSession, source_dir: str, table: str, staging: str) -> DataFrame:
    """The extract of one table, after staging it as CSV with a header."""
    chain = MARKET_CHAINS.get(table)
    if chain is None:
        raise KeyError(f"no market transform for table {table!r}")
    extracted = chain.extract(read_source(spark, source_dir, table))
    csv_sink(extracted, f"{staging}/{table}_extracted")
    return extracted


def market_chain(
    spark: SparkSession, source_dir: str, table: str, staging: str, root: str | None = None
) -> DataFrame:
    """Extract, stage as CSV, transform, stage as CSV and load one table; return a frame over the load.

    Each stage reads back the CSV it wrote, with the schema of the frame written, so a
    lost executor recomputes from the last staged copy rather than from the source.
    """
    extracted = staged_extract(spark, source_dir, table, staging)
    staged = csv_scan(spark, f"{staging}/{table}_extracted", extracted.schema)
    transformed = MARKET_CHAINS[table].transform(staged)
    transformed_path = csv_sink(transformed, f"{staging}/{table}_transformed")
    loaded = csv_scan(spark, transformed_path, transformed.schema)
    return load_table(loaded, f"{MARKET_NAMESPACE}.{table}", root)


def market_potential_etl(
    spark: SparkSession,
    source_dir: str,
    manifest: Sequence[str] = MARKET_MANIFEST,
    root: str | None = None,
    staging: str | None = None,
    parallel: int = DEFAULT_PARALLEL_CHAINS,
) -> DataFrame:
    """Run every manifest chain, then rebuild the datamart if all of them loaded.

    Returns one row per manifest table: table_name and total_rows of the loaded table.
    By default each run stages its copies in a new folder, so runs can overlap.
    A failed chain leaves the mart as it was and raises :class:`ChainFailure` after
    the other chains ran.
    """
    staging = (staging or fresh_folder(spark, MARKET_STAGING)).rstrip("/")
    ensure_namespace(spark, MARKET_NAMESPACE)
    outcomes = run_chains(list(manifest), lambda t: market_chain(spark, source_dir, t, staging, root), parallel)
    loads = {t: load for t, load, error in outcomes if error is None}
    report = [(t, loads[t].count() if t in loads else None) for t, _, _ in outcomes]
    errors = [f"{t}: {e}" for t, _, e in outcomes if e is not None]
    if errors:
        raise ChainFailure("market chains failed: " + "; ".join(errors), report)
    if {"demografi", "data_services"} <= set(manifest):
        load_table(market_datamart(loads["demografi"], loads["data_services"]), MART_TABLE, root)
    return spark.createDataFrame(report, "table_name string, total_rows bigint")


def run_market_potential_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market ETL over the three market tables of ``source_dir``."""
    return market_potential_etl(spark, source_dir)


# ---------------------------------------------------------------- POI versions

# Order of the row kept per POI: latest update first, then the other columns, so that
# the choice is deterministic when two versions share an update time.
POI_VERSION_ORDER = (
    "updated_at", "poi_name", "category", "tags", "source", "address", "district",
    "city", "province", "latitude", "longitude",
)


def latest_poi_versions(data_services: DataFrame) -> DataFrame:
    """One row per poi_id: its latest version by updated_at, all columns unchanged.

    The feeds deliver exact copies and later versions of a POI, late and out of
    order. The window's row limit also runs before the shuffle, so a POI with very
    many copies forwards at most one row per map task.
    """
    order = [col(c).desc_nulls_last() for c in POI_VERSION_ORDER]
    return latest_per_key(data_services, "poi_id", order)


def run_latest_poi_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_poi_versions(read_source(spark, source_dir, "data_services"))


# ---------------------------------------------------------------- place versions

# Order of the row kept per place: latest scrape first, then the other columns.
PLACE_VERSION_ORDER = (
    "scraped_at", "search_string", "title", "categories_0", "categories_1", "total_popular_time",
    "total_score", "reviews_count", "address", "neighborhood", "city", "location_lat", "location_lng",
)


def favorite_place_latest(favorite_place: DataFrame) -> DataFrame:
    """One row per place_id: its latest scrape, all columns unchanged.

    A place appears under several search strings and as exact copies; the latest
    scrape wins, and the remaining columns decide between rows scraped at once.
    """
    order = [col(c).desc_nulls_last() for c in PLACE_VERSION_ORDER]
    return latest_per_key(favorite_place, "place_id", order)


def run_favorite_place_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return favorite_place_latest(read_source(spark, source_dir, "favorite_place"))


# ---------------------------------------------------------------- deduplicated mart

def run_market_datamart_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected datamart counted over the latest version of each POI.

    The latest version is chosen over the whole feed first and the retail rules are
    applied to it, so a POI whose latest version is no longer a sourced retail POI
    with an address is not counted, and copies count once.
    """
    ses = ses_by_district(demografi_extract(read_source(spark, source_dir, "demografi")))
    latest = latest_poi_versions(read_source(spark, source_dir, "data_services"))
    return market_datamart(ses, retail_pois(data_services_extract(latest)), corrected=True)


# ---------------------------------------------------------------- POI summaries

def retail_pois_by_category(data_services: DataFrame) -> DataFrame:
    """Retail POIs per province and category, over the latest version of each POI.

    Province and category are compared upper-cased and trimmed; POIs whose province
    or category is missing after the missing-value rule are not counted.
    """
    pois = retail_pois(data_services_extract(latest_poi_versions(data_services)))
    keyed = pois.select(
        F.upper(F.trim(col("province"))).alias("province"), F.upper(F.trim(col("category"))).alias("category")
    ).where(F.col("province").isNotNull() & F.col("category").isNotNull())
    return keyed.groupBy("province", "category").agg(F.count(F.lit(1)).alias("retail_pois"))


def poi_coordinate_quality(data_services: DataFrame) -> DataFrame:
    """Per feed source: POIs, and how many lack usable coordinates (NULL or exactly 0.0).

    Every feed row counts, copies included, since the view is about what the feeds
    deliver; a missing source is its own group.
    """
    lat, lng = col("latitude"), col("longitude")
    unusable = lat.isNull() | lng.isNull() | (lat == F.lit(0.0)) | (lng == F.lit(0.0))
    return data_services.groupBy(col("source").alias("source")).agg(
        F.count(F.lit(1)).alias("pois"),
        F.count(F.when(unusable, F.lit(1))).alias("without_coordinates"),
        (F.count(F.when(unusable, F.lit(1))) / F.count(F.lit(1))).alias("share_without_coordinates"),
    )


def run_retail_pois_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail_pois_by_category(read_source(spark, source_dir, "data_services"))


def run_poi_coordinate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return poi_coordinate_quality(read_source(spark, source_dir, "data_services"))
