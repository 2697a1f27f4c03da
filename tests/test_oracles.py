"""Each query against an independent DuckDB statement of its result, over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_multiset, assert_same_sequence, duck, duck_columns, spark_rows
from sparkmart.plans import (
    cleaning_sql,
    density,
    market,
    market_sql,
)
from sparkmart.plans.cleaning import clean_accidents, clean_population, clean_properties
from sparkmart.sources.tables import read_source

# Queries whose row order is part of the result.
ORDERED = [
    ("popular_categories", market.run_popular_categories, market_sql.POPULAR_CATEGORIES_SQL),
    ("ses_by_district", market.run_ses_by_district, market_sql.SES_BY_DISTRICT_SQL),
    ("market_datamart", market.run_market_datamart, market_sql.MARKET_DATAMART_SQL),
    ("market_datamart_corrected", market.run_market_datamart_corrected, market_sql.MARKET_DATAMART_CORRECTED_SQL),
    ("market_datamart_sql_file", market.run_market_datamart_sql_file, market_sql.MARKET_DATAMART_SQL),
    ("district_market_ranking", density.run_district_market_ranking, density.DISTRICT_MARKET_RANKING_SQL),
    ("market_datamart_deduplicated", market.run_market_datamart_deduplicated,
     market_sql.MARKET_DATAMART_DEDUPLICATED_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_matches_oracle_in_order(spark, sf_dir, name, fn, sql):
    df = fn(spark, sf_dir)
    assert df.columns == duck_columns(sf_dir, sql)
    assert_same_sequence(spark_rows(df), duck(sf_dir, sql))


@pytest.mark.parametrize("name,fn,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_odd_tables_in_order(spark, odd_dir, name, fn, sql):
    assert_same_sequence(spark_rows(fn(spark, odd_dir)), duck(odd_dir, sql))


AT = dt.datetime(2026, 7, 1, 7, 0, 5, tzinfo=dt.timezone.utc)
AT_TEXT = "2026-07-01 07:00:05"

CLEANING = [
    ("clean_accidents", "australian_accident", lambda df: clean_accidents(df, AT),
     cleaning_sql.CLEAN_ACCIDENTS_SQL_TEMPLATE),
    ("clean_accidents_corrected", "australian_accident", lambda df: clean_accidents(df, AT, corrected=True),
     cleaning_sql.CLEAN_ACCIDENTS_CORRECTED_SQL_TEMPLATE),
    ("clean_properties", "australian_property", lambda df: clean_properties(df, AT),
     cleaning_sql.CLEAN_PROPERTIES_SQL_TEMPLATE),
    ("clean_population", "australian_population", lambda df: clean_population(df, AT),
     cleaning_sql.CLEAN_POPULATION_SQL_TEMPLATE),
    ("clean_population_corrected", "australian_population", lambda df: clean_population(df, AT, corrected=True),
     cleaning_sql.CLEAN_POPULATION_CORRECTED_SQL_TEMPLATE),
]


@pytest.mark.parametrize("name,table,fn,template", CLEANING, ids=[c[0] for c in CLEANING])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_matches_oracle(spark, data_dir, scale, name, table, fn, template):
    folder = str(data_dir / scale)
    actual = spark_rows(fn(read_source(spark, folder, table)))
    assert_same_multiset(actual, duck(folder, template.format(at=AT_TEXT)))


def test_cleaning_does_not_depend_on_session_zone(spark, sf_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        actual = spark_rows(clean_properties(read_source(spark, sf_dir, "australian_property"), AT))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_multiset(actual, duck(sf_dir, cleaning_sql.CLEAN_PROPERTIES_SQL_TEMPLATE.format(at=AT_TEXT)))


@pytest.mark.parametrize("name,table,fn,template", CLEANING, ids=[c[0] for c in CLEANING])
def test_cleaning_without_ansi_mode(spark, odd_dir, name, table, fn, template):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        actual = spark_rows(fn(read_source(spark, odd_dir, table)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_multiset(actual, duck(odd_dir, template.format(at=AT_TEXT)))
