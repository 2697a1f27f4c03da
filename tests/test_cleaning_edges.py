"""Edge cases of the cleaning rules on small frames built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.text import (
    digits_to_long_or_zero,
    parse_timestamp_ntz,
    to_double_or_zero,
    to_long_or_zero,
)
from sparkmart.operators.columns import MissingColumnError, drop_columns_if_present, drop_columns_strict
from sparkmart.operators.relational import drop_last_rows
from sparkmart.plans.cleaning import (
    ACCIDENT_DROPPED,
    PROPERTY_DROPPED,
    check_run_dates,
    clean_accidents,
    clean_population,
    clean_properties,
)

AT = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def values(df, column="v"):
    return [r[0] for r in df.select(column).collect()]


def test_speed_text_keeps_digits_only(spark):
    df = spark.createDataFrame(
        [("100",), ("<40",), ("-9",), ("Unspecified",), (None,), ("  80",), ("60km/h",), ("",)], "s string"
    )
    out = df.select(digits_to_long_or_zero(F.col("s"), df.schema["s"].dataType).alias("v"))
    assert values(out) == [100, 40, 9, 0, 0, 80, 60, 0]


def test_numeric_column_is_truncated_not_stripped(spark):
    df = spark.createDataFrame([(-9.0,), (60.0,), (None,), (60.7,)], "s double")
    out = df.select(digits_to_long_or_zero(F.col("s"), df.schema["s"].dataType).alias("v"))
    assert values(out) == [-9, 60, 0, 60]


def test_price_text(spark):
    df = spark.createDataFrame(
        [("$435,000",), ("$1.2m",), ("$500,000 - $550,000",), ("Contact agent",), ("$650k",),
         ("$ 650 000",), ("99999999999999999999",)],
        "s string",
    )
    out = df.select(digits_to_long_or_zero(F.col("s"), df.schema["s"].dataType).alias("v"))
    assert values(out) == [435000, 12, 500000550000, 0, 650, 650000, 0]


def test_count_parsing(spark):
    df = spark.createDataFrame([("1234",), ("0",), ("12.7",), ("-5",), ("x",), ("",), (None,), ("-12.7",)], "s string")
    assert values(df.select(to_long_or_zero("s").alias("v"))) == [1234, 0, 12, -5, 0, 0, 0, -12]


def test_measure_parsing(spark):
    df = spark.createDataFrame([("65.5",), ("1000.25",), ("0",), ("1d",), ("NaN",), ("inf",), ("2e3",), (None,)], "s string")
    assert values(df.select(to_double_or_zero("s").alias("v"))) == [65.5, 1000.25, 0.0, 0.0, 0.0, 0.0, 2000.0, 0.0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_run_date_parse_is_strict(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("2024-03-05",), (None,)], "d string")
        got = good.select(parse_timestamp_ntz("d").alias("v")).collect()
        assert got[0][0] == dt.datetime(2024, 3, 5) and got[1][0] is None
        bad = spark.createDataFrame([("05/03/2024",), ("2024-02-30",)], "d string")
        for text in ("05/03/2024", "2024-02-30"):
            with pytest.raises(Exception):
                bad.where(bad.d == text).select(parse_timestamp_ntz("d")).collect()
        lenient = [r[0] for r in bad.select(parse_timestamp_ntz("d", strict=False)).collect()]
        assert lenient == [None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_drop_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(MissingColumnError):
        drop_columns_strict(df, ["c"])
    assert drop_columns_if_present(df, ["c"]).columns == ["a", "b"]
    assert drop_columns_strict(df, ["a"]).columns == ["b"]


def _accidents(spark, rows):
    cols = ["crash_id", "state", "speed_limit"] + list(ACCIDENT_DROPPED)
    schema = ", ".join(f"`{c}` {'bigint' if c == 'crash_id' else 'string'}" for c in cols)
    return spark.createDataFrame([r + ("x",) * len(ACCIDENT_DROPPED) for r in rows], schema)


def test_accidents_keep_or_remove_copies(spark):
    df = _accidents(spark, [(1, "NSW", "100"), (1, "NSW", "100"), (2, None, "<40")])
    as_written = clean_accidents(df, AT)
    assert as_written.count() == 3
    assert as_written.columns == ["crash_id", "state", "speed_limit", "extracted_at"]
    corrected = clean_accidents(df, AT, corrected=True).collect()
    assert [tuple(r) for r in corrected] == [(1, "NSW", 100, "2026-01-02 03:04:05")]


def test_accidents_fail_on_missing_drop_column(spark):
    df = _accidents(spark, [(1, "NSW", "100")]).drop("sa4_name_2016")
    with pytest.raises(MissingColumnError):
        clean_accidents(df, AT)


def test_accident_names_are_normalised(spark):
    cols = ["Crash ID", "Speed Limit"] + list(ACCIDENT_DROPPED)
    schema = ", ".join(f"`{c}` string" for c in cols)
    df = spark.createDataFrame([("1", "<40") + ("x",) * len(ACCIDENT_DROPPED)], schema)
    out = clean_accidents(df.withColumnRenamed("Speed Limit", "speed_limit"), AT)
    assert out.columns == ["Crash_ID", "speed_limit", "extracted_at"]


def _properties(spark, dates):
    # Listings made up for the test.
    cols = ["listing_id", "price", "listing_agency", "RunDate"] + list(PROPERTY_DROPPED)
    schema = ", ".join(f"`{c}` {'bigint' if c == 'listing_id' else 'string'}" for c in cols)
    rows = [(i, "$1,000", "Acme Homes  É", d) + ("x",) * len(PROPERTY_DROPPED) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, schema)


def test_properties_clean_and_check(spark):
    df = _properties(spark, ["2024-01-31", None])
    out = clean_properties(df, AT).collect()
    assert [tuple(r) for r in out] == [
        (0, 1000, "acme homes  é", dt.datetime(2024, 1, 31), "2026-01-02 03:04:05"),
        (1, 1000, "acme homes  é", None, "2026-01-02 03:04:05"),
    ]
    check_run_dates(df)
    with pytest.raises(ValueError):
        check_run_dates(_properties(spark, ["2024-01-31", "tomorrow"]))


@pytest.mark.parametrize("n,kept", [(8, [1, 2]), (6, []), (3, [])])
def test_drop_last_rows(spark, n, kept):
    df = spark.createDataFrame([(i,) for i in range(n, 0, -1)], "row_no bigint")
    assert sorted(values(drop_last_rows(df, "row_no", 6), "row_no")) == kept


def _sheet(spark):
    cols = ["row_no", "code", "label", "year", "persons_no", "working_age_population_pct"]
    rows = [
        (1, "10050", "Albury", "2021", "1,234", "65.5"),
        (2, "-", "-", "-", "-", "-"),
        (3, "x", None, "", "12.7", "1,000.25"),
    ] + [(i, None, "footnote", None, None, None) for i in range(4, 10)]
    schema = "row_no bigint, " + ", ".join(f"{c} string" for c in cols[1:])
    return spark.createDataFrame(rows, schema)


def test_population_as_written(spark):
    out = clean_population(_sheet(spark), AT).orderBy("row_no").collect()
    assert [tuple(r) for r in out] == [
        (1, 10050.0, 0.0, 2021.0, 1234, 65.5, "2026-01-02 03:04:05"),
        (2, 0.0, 0.0, 0.0, 0, 0.0, "2026-01-02 03:04:05"),
        (3, 0.0, 0.0, 0.0, 12, 1000.25, "2026-01-02 03:04:05"),
    ]


def test_population_corrected(spark):
    out = clean_population(_sheet(spark), AT, corrected=True).orderBy("row_no").collect()
    assert [tuple(r) for r in out] == [
        (1, "10050", "Albury", "2021", 1234, 65.5, "2026-01-02 03:04:05"),
        (2, "0", "0", "0", 0, 0.0, "2026-01-02 03:04:05"),
        (3, "x", None, "", 12, 1000.25, "2026-01-02 03:04:05"),
    ]


def test_cleaning_chain_fails_before_writing(spark, scratch_dir):
    import os

    from sparkmart.plans.cleaning import cleaning_chain

    source = os.path.join(scratch_dir, "src")
    bad = _properties(spark, ["2024-01-31", "31/01/2024"])
    bad.write.parquet(os.path.join(source, "australian_property.parquet"))
    staging = os.path.join(scratch_dir, "staging")
    with pytest.raises(ValueError):
        cleaning_chain(spark, source, "australian_property", AT, staging, root=scratch_dir)
    assert not os.path.exists(staging)


def test_cleaning_etl_passes_unknown_tables_with_a_stamp(spark, small_dir, scratch_dir):
    from sparkmart.plans.cleaning import australian_cleaning_etl
    from sparkmart.sources.catalog import catalog_table_scan
    from sparkmart.sources.tables import read_source

    report = australian_cleaning_etl(
        spark, small_dir, ["australian_population", "district"], at=AT, root=scratch_dir
    ).collect()
    source = read_source(spark, small_dir, "district")
    assert {r["table_name"]: r["total_rows"] for r in report}["district"] == source.count()
    loaded = catalog_table_scan(spark, "final_etl_airflow.district")
    assert loaded.columns == source.columns + ["extracted_at"]
    assert {r[0] for r in loaded.select("extracted_at").distinct().collect()} == {"2026-01-02 03:04:05"}


def test_cleaning_etl_rerun_is_identical(spark, small_dir, scratch_dir):
    from sparkmart.plans.cleaning import CLEANING_MANIFEST, australian_cleaning_etl
    from sparkmart.sources.catalog import catalog_table_scan

    def snapshot():
        return {t: sorted((tuple(r) for r in catalog_table_scan(spark, f"final_etl_airflow.{t}").collect()), key=repr)
                for t in CLEANING_MANIFEST}

    first_report = australian_cleaning_etl(spark, small_dir, at=AT, root=scratch_dir).collect()
    first = snapshot()
    second_report = australian_cleaning_etl(spark, small_dir, at=AT, root=scratch_dir).collect()
    assert first_report == second_report and snapshot() == first
