"""User functions, transform-by-name dispatch, the bronze command line and minute truncation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.time import truncate_minute
from sparkmart.functions.udf import map_column
from sparkmart.plans import bronze
from sparkmart.plans.cleaning import CLEANERS, table_transform
from sparkmart.sources.catalog import catalog_table_scan

UTC = dt.timezone.utc


def test_map_column_skips_nulls(spark):
    shout = map_column(lambda s: s.upper() + "!", "string")
    df = spark.createDataFrame([("a",), (None,), ("b c",)], "s string")
    assert [r[0] for r in df.select(shout("s")).collect()] == ["A!", None, "B C!"]


def test_table_transform_pass_or_error(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert table_transform("unknown", df, CLEANERS).collect() == df.collect()
    with pytest.raises(KeyError):
        table_transform("unknown", df, CLEANERS, on_unknown="error")
    doubled = table_transform("t", df, {"t": lambda d, k: d.select((F.col("x") * k).alias("x"))}, k=2)
    assert doubled.collect()[0][0] == 2


def test_truncate_and_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 5, 59, 999999, tzinfo=UTC),)], "t timestamp")
    got = df.select(truncate_minute("t").alias("a"), truncate_minute("t", -2).alias("b")).collect()[0]
    assert got["a"].astimezone(UTC) == dt.datetime(2026, 1, 1, 10, 5, tzinfo=UTC)
    assert got["b"].astimezone(UTC) == dt.datetime(2026, 1, 1, 10, 3, tzinfo=UTC)


def test_bronze_command_line_and_frame(spark, small_dir, capsys):
    bronze.main(["--table", "district", "--source-dir", small_dir])
    printed = capsys.readouterr().out
    assert "extracted_at: timestamp" in printed and "geometry" not in printed
    stored = catalog_table_scan(spark, "bronze.district")
    assert stored.columns == [
        "district_id", "district_name", "city", "province", "area_km2", "updated_at", "extracted_at"
    ]
    assert stored.select("extracted_at").distinct().count() == 1


def test_bronze_manifest_isolates_failures(spark, small_dir):
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    report = bronze.bronze_ingest_manifest(
        spark, bronze.BronzeSource(source_dir=small_dir), ["district", "missing_table"], at=at
    )
    rows = {r["table_name"]: (r["total_rows"], r["status"]) for r in report.collect()}
    assert rows["missing_table"] == (None, "failed")
    assert rows["district"][1] == "loaded" and rows["district"][0] > 0


def test_job_command_line(spark, small_dir, scratch_dir, capsys):
    from sparkmart.__main__ import JOBS, main

    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "market_datamart" in listed
    out = f"{scratch_dir}/pois"
    main(["run", "retail_pois", "--source-dir", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == JOBS["retail_pois"](spark, small_dir).count()


def test_jdbc_partition_column_choice():
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

    from sparkmart.sources.jdbc import pick_partition_column

    def schema(*fields):
        return StructType([StructField(n, t) for n, t in fields])

    assert pick_partition_column(schema(("name", StringType()), ("id", LongType()), ("d", DateType()))) == "id"
    assert pick_partition_column(schema(("name", StringType()), ("d", DateType()))) == "d"
    assert pick_partition_column(schema(("name", StringType()))) is None


def test_replace_sentinel_only_touches_exact_text(spark):
    from sparkmart.operators.columns import replace_sentinel

    df = spark.createDataFrame([("-", " -", 1), (None, "a-b", 2)], "a string, b string, n int")
    out = [tuple(r) for r in replace_sentinel(df, "-", "0").collect()]
    assert out == [("0", " -", 1), (None, "a-b", 2)]


def test_jobs_accept_a_table_source(spark, small_dir):
    from sparkmart.plans import market
    from sparkmart.sources.tables import TableSource

    source = TableSource(source_dir=small_dir)
    by_path = sorted((tuple(r) for r in market.run_retail_pois(spark, small_dir).collect()), key=repr)
    by_source = sorted((tuple(r) for r in market.run_retail_pois(spark, source).collect()), key=repr)
    assert by_source == by_path
    with pytest.raises(ValueError):
        TableSource().read(spark, "district")


def test_whole_numbers_with_exponents_are_exact(spark):
    from pyspark.sql import functions as F

    from sparkmart.functions import to_long_or_zero

    texts = {"9.21e18": 9210000000000000000, "1e19": 0, "-1.29e1": -12, "5e-1": 0, "1e400": 0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", to_long_or_zero(F.col("t"))).collect()} == texts
