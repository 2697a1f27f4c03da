"""Edge cases of the market filters, aggregates and the district datamart."""

from __future__ import annotations

import pytest

from sparkmart.operators.columns import null_missing_tokens
from sparkmart.operators.relational import (
    filter_contains,
    filter_not_null,
    filter_present,
    filter_threshold,
    group_sum,
)
from sparkmart.plans.market import (
    ChainFailure,
    market_datamart,
    market_datamart_from_sql_file,
    market_potential_etl,
    popular_categories,
)


def test_threshold_and_contains(spark):
    df = spark.createDataFrame([(999,), (1000,), (None,)], "v bigint")
    assert [r[0] for r in filter_threshold(df, "v", 1000).collect()] == [1000]
    tags = spark.createDataFrame([("Retail",), ("Food;Retail;Mall",), ("retail",), (None,), (" Retail ",)], "t string")
    assert [r[0] for r in filter_contains(tags, "t", "Retail").collect()] == ["Retail", "Food;Retail;Mall", " Retail "]


def test_not_null_keeps_empty_and_present_drops_tokens(spark):
    df = spark.createDataFrame([("",), (None,)], "s string")
    assert [r[0] for r in filter_not_null(df, "s").collect()] == [""]
    addr = spark.createDataFrame([("Jl. 1",), ("",), ("N/A",), (None,), ("  ",), ("-",), ("Tidak ada",)], "a string")
    kept = filter_present(null_missing_tokens(addr), "a").collect()
    assert [r[0] for r in kept] == ["Jl. 1", "  ", "-", "Tidak ada"]


def test_group_sum_pandas_rules(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 5)], "k string, v bigint")
    out = sorted(tuple(r) for r in group_sum(df, ["k"], "v").collect())
    assert out == [("a", 3), ("b", 0)]


def test_popular_categories_exact_keys(spark):
    df = spark.createDataFrame(
        [("Restoran", 1200), ("restoran", 1000), ("Restoran", 1500), ("NA", 5000), ("", 4000), (None, 3000)],
        "categories_0 string, total_popular_time bigint",
    )
    assert [tuple(r) for r in popular_categories(df).collect()] == [("Restoran", 2700), ("restoran", 1000)]


def _mart_inputs(spark):
    # District totals and POIs made up for the test.
    ses = spark.createDataFrame(
        [("JATIM", "SURABAYA", "GUBENG", 10), ("JATIM", "SIDOARJO", "GUBENG", 5), ("JATIM", "SURABAYA", "TANDES", 7)],
        "Provinsi string, `Kab/Kota` string, Kecamatan string, Total_SES_A bigint",
    )
    pois = spark.createDataFrame(
        [("Gubeng", "a"), ("Gubeng", "b"), ("gubeng", "c"), ("Rungkut", None), (None, "d")],
        "district string, poi_name string",
    )
    return ses, pois


def test_mart_as_written(spark):
    ses, pois = _mart_inputs(spark)
    got = [tuple(r) for r in market_datamart(ses, pois).collect()]
    assert got == [("GUBENG", 15, 1), ("GUBENG", 15, 2), ("RUNGKUT", 0, 0), ("TANDES", 7, 0), (None, 0, 1)]


def test_mart_corrected(spark):
    ses, pois = _mart_inputs(spark)
    got = [tuple(r) for r in market_datamart(ses, pois, corrected=True).collect()]
    assert got == [("GUBENG", 15, 3), ("RUNGKUT", 0, 0), ("TANDES", 7, 0), (None, 0, 1)]


def test_sql_file_mart_equals_frame_mart(spark):
    ses, pois = _mart_inputs(spark)
    from_file = [tuple(r) for r in market_datamart_from_sql_file(spark, ses, pois).collect()]
    assert from_file == [tuple(r) for r in market_datamart(ses, pois).collect()]


def test_unknown_manifest_table_fails_and_keeps_mart(spark, small_dir, sf_dir, scratch_dir):
    market_potential_etl(spark, sf_dir, staging=scratch_dir)
    before = sorted((tuple(r) for r in spark.table("gold.final_project_result").collect()), key=repr)
    with pytest.raises(ChainFailure) as err:
        market_potential_etl(
            spark, small_dir, ["favorite_place", "demografi", "data_services", "no_such_table"], staging=scratch_dir
        )
    assert [t for t, _ in err.value.report] == ["favorite_place", "demografi", "data_services", "no_such_table"]
    assert all(n is not None for _, n in err.value.report[:3])
    assert err.value.report[3] == ("no_such_table", None)
    after = sorted((tuple(r) for r in spark.table("gold.final_project_result").collect()), key=repr)
    assert after == before


def test_market_etl_rerun_is_stable(spark, small_dir, scratch_dir):
    first = sorted(tuple(r) for r in market_potential_etl(spark, small_dir, staging=scratch_dir).collect())
    mart = sorted((tuple(r) for r in spark.table("gold.final_project_result").collect()), key=repr)
    second = sorted(tuple(r) for r in market_potential_etl(spark, small_dir, staging=scratch_dir).collect())
    assert first == second
    assert mart == sorted((tuple(r) for r in spark.table("gold.final_project_result").collect()), key=repr)


def test_earlier_mart_results_stay_readable(spark, small_dir):
    from sparkmart.plans import market

    first = market.run_market_datamart(spark, small_dir)
    later = market.run_market_datamart_corrected(spark, small_dir)
    assert first.count() > 0 and later.count() > 0


def test_marts_can_run_side_by_side(spark, small_dir):
    from concurrent.futures import ThreadPoolExecutor

    from sparkmart.plans import market

    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(lambda: market.run_market_datamart(spark, small_dir).count()) for _ in range(4)]
        assert len({run.result() for run in runs}) == 1
