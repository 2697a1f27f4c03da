"""Cleaning ETL for the Australian tables: road fatalities, property listings and a
regional statistics sheet.

Each cleaner turns dirty text into typed columns with JVM-side expressions only:

* accidents: five columns dropped, names normalised, ``speed_limit`` read from its
  digits (``'<40'`` gives 40, ``'Unspecified'`` gives 0);
* properties: eleven columns dropped, ``price`` read from its digits (``'$1.2m'``
  gives 12, ``'$500,000 - $550,000'`` gives 500000550000), the agency lower-cased and
  ``RunDate`` parsed strictly;
* population: the six footnote rows at the end dropped, ``'-'`` read as zero and
  every column typed by a marker in its name.

The default forms keep two known defects for compatibility with existing loads:
duplicate and incomplete accident rows are kept, and every population column
without a count marker becomes a double, text labels included. ``corrected=True``
gives the intended behaviour. Every cleaner stamps the rows with the load time as UTC text.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import (
    digits_to_long_or_zero,
    lower_text,
    parse_timestamp_ntz,
    strip_thousands,
    to_double_or_zero,
    to_long_or_zero,
)
from ..operators.columns import (
    NameRule,
    audit_stamp_text,
    cast_by_name,
    col,
    drop_columns_strict,
    normalize_column_names,
    replace_sentinel,
    require_columns,
)
from ..operators.relational import dedupe_rows, drop_incomplete_rows, drop_last_rows
from ..session import resolve_at, warehouse_root
from ..sources.catalog import catalog_table_scan, ensure_namespace, replace_table
from ..sources.files import parquet_scan, parquet_sink
from ..sources.tables import read_source
from .manifest import DEFAULT_PARALLEL_CHAINS, run_chains

CLEANING_NAMESPACE = "final_etl_airflow"

# Columns the accident cleaner drops.
ACCIDENT_DROPPED = (
    "national_road_type",
    "national_remoteness_areas",
    "sa4_name_2016",
    "national_lga_name_2017",
    "heavy_rigid_truck_involvement",
)
ACCIDENT_SPEED = "speed_limit"

# Columns the property cleaner drops.
PROPERTY_DROPPED = (
    "building_size",
    "land_size",
    "preferred_size",
    "open_date",
    "latitude",
    "longitude",
    "breadcrumb",
    "category_name",
    "location_type",
    "location_name",
    "address_1",
)
PROPERTY_PRICE = "price"
PROPERTY_AGENCY = "listing_agency"
PROPERTY_RUN_DATE = "RunDate"
RUN_DATE_FORMAT = "yyyy-MM-dd"

# The population sheet: its ordering column, its footnote rows and the cell that means none.
POPULATION_ORDER = "row_no"
POPULATION_FOOTNOTE_ROWS = 6
POPULATION_NONE = "-"

# Name markers of the population columns: counts, then the measures.
COUNT_MARKER = "_no"
MEASURE_MARKERS = ("_pct", "_per_km2", "_years", "_rate")
TEXT_COLUMNS = ("code", "label")


def _count(c):
    return to_long_or_zero(strip_thousands(c))


def _measure(c):
    return to_double_or_zero(strip_thousands(c))


def clean_accidents(df: DataFrame, at: dt.datetime | None = None, corrected: bool = False) -> DataFrame:
    """Road-fatality rows with an integer ``speed_limit`` and a load stamp.

    By default every row is kept; corrected, exact duplicates are reduced to one and
    rows with any NULL are removed before the speed is parsed.
    """
    kept = normalize_column_names(drop_columns_strict(df, ACCIDENT_DROPPED))
    if corrected:
        kept = drop_incomplete_rows(dedupe_rows(kept))
    require_columns(kept, [ACCIDENT_SPEED])
    speed_type = kept.schema[ACCIDENT_SPEED].dataType
    typed = kept.select(
        *[
            digits_to_long_or_zero(col(c), speed_type).alias(c) if c == ACCIDENT_SPEED else col(c)
            for c in kept.columns
        ]
    )
    return audit_stamp_text(typed, at)


def clean_properties(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Property listings with an integer price, lower-cased agency and parsed run date.

    A run date that is not 'yyyy-MM-dd' text fails the job when the rows are computed;
    :func:`check_run_dates` finds such rows before anything is written.
    """
    kept = drop_columns_strict(df, PROPERTY_DROPPED)
    require_columns(kept, [PROPERTY_PRICE, PROPERTY_AGENCY, PROPERTY_RUN_DATE])
    price_type = kept.schema[PROPERTY_PRICE].dataType
    out = []
    for c in kept.columns:
        if c == PROPERTY_PRICE:
            out.append(digits_to_long_or_zero(col(c), price_type).alias(c))
        elif c == PROPERTY_AGENCY:
            out.append(lower_text(col(c)).alias(c))
        elif c == PROPERTY_RUN_DATE:
            out.append(parse_timestamp_ntz(col(c), RUN_DATE_FORMAT).alias(c))
        else:
            out.append(col(c))
    return audit_stamp_text(kept.select(*out), at)


def check_run_dates(df: DataFrame) -> None:
    """Raise ``ValueError`` if some run date is present but not 'yyyy-MM-dd' text.

    Reads only the run-date column and stops at the first bad value.
    """
    text = col(PROPERTY_RUN_DATE)
    parsed = parse_timestamp_ntz(text, RUN_DATE_FORMAT, strict=False)
    bad = df.where(text.isNotNull() & parsed.isNull()).select(text).limit(1).collect()
    if bad:
        raise ValueError(f"{PROPERTY_RUN_DATE} does not parse as {RUN_DATE_FORMAT}: {bad[0][0]!r}")


def clean_population(df: DataFrame, at: dt.datetime | None = None, corrected: bool = False) -> DataFrame:
    """The statistics sheet without its footnotes, with ``'-'`` read as zero and typed columns.

    By default count columns become bigint and every other column (codes and labels
    included) a double. Corrected, measures become doubles, codes and labels stay
    text and unmarked columns are left as they are.
    """
    require_columns(df, [POPULATION_ORDER])
    body = drop_last_rows(df, POPULATION_ORDER, POPULATION_FOOTNOTE_ROWS)
    dashed = replace_sentinel(body, POPULATION_NONE, "0")
    if corrected:
        rules = [NameRule(COUNT_MARKER, _count)] + [NameRule(m, _measure) for m in MEASURE_MARKERS]
        typed = cast_by_name(dashed, rules, keep=(POPULATION_ORDER,) + TEXT_COLUMNS)
    else:
        typed = cast_by_name(dashed, [NameRule(COUNT_MARKER, _count)], default=_measure, keep=(POPULATION_ORDER,))
    return audit_stamp_text(typed, at)


def clean_accidents_corrected(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return clean_accidents(df, at, corrected=True)


def clean_population_corrected(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return clean_population(df, at, corrected=True)


# Cleaner per source table, as the ETL applies them (the default forms).
CLEANERS: dict[str, Callable[[DataFrame, dt.datetime | None], DataFrame]] = {
    "australian_accident": clean_accidents,
    "australian_property": clean_properties,
    "australian_population": clean_population,
}

CLEANING_MANIFEST = ("australian_accident", "australian_property", "australian_population")


def table_transform(
    table: str,
    df: DataFrame,
    transforms: dict[str, Callable[..., DataFrame]],
    on_unknown: str = "pass",
    **params,
) -> DataFrame:
    """Apply the transform registered for ``table``.

    An unknown table passes through unchanged with ``on_unknown='pass'`` and raises
    ``KeyError`` with ``'error'``.
    """
    fn = transforms.get(table)
    if fn is None:
        if on_unknown == "pass":
            return df
        raise KeyError(f"no transform for table {table!r}")
    return df.transform(fn, **params)


def validate_before_write(table: str, df: DataFrame) -> None:
    """Fail before anything is written if ``df`` cannot be cleaned as ``table``.

    Checks that the columns to drop exist and, for listings, that every run date parses.
    """
    if table == "australian_accident":
        require_columns(df, ACCIDENT_DROPPED)
    elif table == "australian_property":
        require_columns(df, PROPERTY_DROPPED + (PROPERTY_RUN_DATE,))
        check_run_dates(df)
    elif table == "australian_population":
        require_columns(df, [POPULATION_ORDER])


def cleaning_chain(
    spark: SparkSession,
    source_dir: str,
    table: str,
    at: dt.datetime,
    staging: str,
    root: str | None = None,
) -> int:
    """Extract, stage, clean, stage and load one table; return the loaded row count.

    The staged Parquet copies cut the lineage: the load reads the cleaned copy, so a
    lost executor recomputes from it instead of from the source.
    """
    folder = f"{staging}/data/{CLEANING_NAMESPACE}/{table}"
    source = read_source(spark, source_dir, table)
    validate_before_write(table, source)
    extracted = parquet_scan(spark, parquet_sink(source, f"{folder}/extracted.parquet"))
    cleaner = CLEANERS.get(table)
    cleaned = cleaner(extracted, at) if cleaner else audit_stamp_text(extracted, at)
    transformed = parquet_scan(spark, parquet_sink(cleaned, f"{folder}/transformed.parquet"))
    name = replace_table(transformed, f"{CLEANING_NAMESPACE}.{table}", root)
    return catalog_table_scan(spark, name).count()


def australian_cleaning_etl(
    spark: SparkSession,
    source_dir: str,
    manifest: Sequence[str] = CLEANING_MANIFEST,
    at: dt.datetime | None = None,
    root: str | None = None,
    staging: str | None = None,
    parallel: int = DEFAULT_PARALLEL_CHAINS,
) -> DataFrame:
    """Run the cleaning chain for every manifest table with one shared load time.

    Returns one row per table: table_name and total_rows loaded.
    """
    at = resolve_at(at)
    staging = (staging or root or warehouse_root(spark)).rstrip("/")
    ensure_namespace(spark, CLEANING_NAMESPACE)
    outcomes = run_chains(
        list(manifest), lambda t: cleaning_chain(spark, source_dir, t, at, staging, root), parallel
    )
    failed = [(t, e) for t, _, e in outcomes if e is not None]
    if failed:
        raise failed[0][1]
    report = [(t, rows) for t, rows, _ in outcomes]
    return spark.createDataFrame(report, "table_name string, total_rows bigint")


def run_clean_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_accidents(read_source(spark, source_dir, "australian_accident"))


def run_clean_accidents_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_accidents(read_source(spark, source_dir, "australian_accident"), corrected=True)


def run_clean_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_properties(read_source(spark, source_dir, "australian_property"))


def run_clean_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_population(read_source(spark, source_dir, "australian_population"))


def run_clean_population_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_population(read_source(spark, source_dir, "australian_population"), corrected=True)


def run_australian_cleaning_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    return australian_cleaning_etl(spark, source_dir)
