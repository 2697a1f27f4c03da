"""Round trips through the sinks: CSV, Parquet staging and warehouse tables."""

from __future__ import annotations

import datetime as dt
import os

from sparkmart.plans.adhoc import csv_round_trip, run_sql_text_query
from sparkmart.sources.catalog import catalog_table_scan, inspect_table, replace_table
from sparkmart.sources.files import csv_scan, csv_sink
from sparkmart.sources.sql import sql_inline
from sparkmart.sources.tables import read_source

# Awkward text for the CSV writer; the values are made up for the test.
AWKWARD = [
    (1, "comma, inside", 1.0000000000000002, dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)),
    (2, 'a "quoted" word', -0.0, dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)),
    (3, "two\nlines\r\nand a tab\t", 1e-300, None),
    (4, "  outer spaces  ", None, dt.datetime(1999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)),
    (5, "emoji \U0001F600 and 漢字 and é / é", 3.5, None),
    (6, "x" * 5000, 2.0, None),
    (7, "N/A", 0.1, None),
    (8, "null", 0.2, None),
    (9, None, 0.3, None),
    (10, '"', 0.4, None),
    (11, "#comment-like", 0.5, None),
]
SCHEMA = "id bigint, s string, d double, t timestamp"


def test_csv_round_trip_keeps_awkward_values(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    back = csv_round_trip(df, f"{scratch_dir}/awkward")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_written_twice_leaves_one_copy(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA).repartition(3)
    path = f"{scratch_dir}/twice"
    csv_sink(df, path)
    csv_sink(df, path)
    assert csv_scan(spark, path, df.schema).count() == len(AWKWARD)


def test_empty_string_may_come_back_null(spark, scratch_dir):
    df = spark.createDataFrame([(1, "")], "id bigint, s string")
    back = csv_round_trip(df, f"{scratch_dir}/empty").collect()
    assert back[0][1] in ("", None)


def test_replace_table_twice_and_inspect(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "`Kab/Kota` bigint, `P (no.)` string")
    replace_table(df, "silver.punctuated", root=scratch_dir)
    replace_table(df.union(df), "silver.punctuated", root=scratch_dir)
    stored = catalog_table_scan(spark, "silver.punctuated")
    assert stored.count() == 2
    assert [tuple(r) for r in inspect_table(stored).collect()] == [
        (1, "Kab/Kota", "bigint", True),
        (2, "P (no.)", "string", True),
    ]


def test_sql_text_inline_and_file(spark, sf_dir, scratch_dir):
    from_file = run_sql_text_query(spark, sf_dir)
    assert from_file.columns == [
        "district_id", "district_name", "city", "province", "area_km2", "geometry", "updated_at"
    ]
    inline = run_sql_text_query(spark, sf_dir, "SELECT count(*) AS n FROM DISTRICT")
    assert inline.collect()[0][0] == from_file.count()
    path = os.path.join(scratch_dir, "q.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT `district_name` FROM district WHERE district_id = 1;\n")
    assert run_sql_text_query(spark, sf_dir, path).columns == ["district_name"]


def test_sql_unknown_table_is_an_error(spark):
    import pytest

    with pytest.raises(Exception):
        sql_inline(spark, "SELECT * FROM no_such_table_here").collect()


def test_staged_tables_resolve_case_insensitively(spark, sf_dir):
    ses = read_source(spark, sf_dir, "demografi").selectExpr("lls2020_kec AS Kecamatan")
    out = sql_inline(spark, "SELECT kecamatan FROM staged_ses", {"staged_ses": ses})
    assert out.count() == ses.count()


def test_sql_against_a_warehouse_table(spark, small_dir):
    from sparkmart.plans.bronze import BronzeSource, bronze_ingest
    from sparkmart.sources.sql import sql_text_or_file

    written = bronze_ingest(spark, "district", BronzeSource(source_dir=small_dir), show_schema=False)
    out = sql_text_or_file(spark, "SELECT * FROM bronze.district")
    assert out.count() == written.count() and "geometry" not in out.columns


def test_csv_scan_can_infer_types(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2.5, "a"), (2, None, "b")], "i bigint, d double, s string")
    path = csv_sink(df, f"{scratch_dir}/typed")
    inferred = csv_scan(spark, path, infer_schema=True)
    assert dict(inferred.dtypes) == {"i": "int", "d": "double", "s": "string"}
    assert dict(csv_scan(spark, path).dtypes) == {"i": "string", "d": "string", "s": "string"}


def test_parquet_stage_round_trip(spark, scratch_dir):
    from sparkmart.sources.files import parquet_scan, parquet_sink

    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = f"{scratch_dir}/stage.parquet"
    parquet_sink(df.limit(3), path)
    parquet_sink(df, path)
    back = parquet_scan(spark, path)
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
