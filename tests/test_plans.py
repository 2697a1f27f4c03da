"""Physical-plan checks: pushed filters, pruned columns, bounded broadcasts, no Python."""

from __future__ import annotations

import pytest

from sparkmart.plans import cleaning, intervals, market, runlog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(market.run_data_services_extract(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(tags), IsNotNull(source), StringContains(tags,Retail)]" in text
    fav = plan_text(market.run_favorite_place_extract(spark, sf_dir))
    assert "GreaterThanOrEqual(total_popular_time,1000)" in fav
    assert "In(search_string" in fav


def test_ses_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(market.run_ses_by_district(spark, sf_dir))
    assert "ReadSchema: struct<lls2020_prov:string,lls2020_kabkot:string,lls2020_kec:string,first_sen19_pop_a:bigint>" in text


def test_latest_run_limits_before_the_shuffle(spark, sf_dir):
    text = plan_text(runlog.run_latest_run_per_dag(spark, sf_dir))
    exchange = text.find("Exchange")
    assert exchange >= 0
    assert "WindowGroupLimit" in text[exchange:], "a group limit must run below the shuffle"


def test_footnote_drop_broadcasts_only_the_top_rows(spark, sf_dir):
    text = plan_text(cleaning.run_clean_population(spark, sf_dir))
    assert "TakeOrderedAndProject(limit=6" in text
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


@pytest.mark.parametrize(
    "fn",
    [
        market.run_market_datamart_corrected,
        cleaning.run_clean_accidents,
        cleaning.run_clean_properties,
        intervals.run_interval_totals_friday_two_hourly,
        intervals.run_missing_intervals,
        runlog.run_upstream_readiness,
        runlog.run_conf_json_decode,
    ],
)
def test_no_python_evaluation(spark, sf_dir, fn):
    text = plan_text(fn(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def _partial_before_exchange(text: str, fn_name: str) -> bool:
    """True when a partial aggregate of ``fn_name`` sits below (after, in the text) a shuffle."""
    exchange = text.find("Exchange hashpartitioning")
    return exchange >= 0 and f"partial_{fn_name}" in text[exchange:]


def test_poi_counts_combine_before_the_shuffle(spark, sf_dir):
    from sparkmart.plans.market import data_services_extract, market_datamart, retail_pois
    from sparkmart.sources.tables import read_source

    ses = market.run_ses_by_district(spark, sf_dir)
    pois = retail_pois(data_services_extract(read_source(spark, sf_dir, "data_services")))
    text = plan_text(market_datamart(ses, pois))
    assert _partial_before_exchange(text, "count")
    assert _partial_before_exchange(text, "sum")


def test_interval_totals_combine_before_the_shuffle(spark, sf_dir):
    text = plan_text(intervals.run_interval_totals_minutely(spark, sf_dir))
    assert _partial_before_exchange(text, "count")


def test_copies_are_reduced_before_the_shuffle(spark, sf_dir):
    text = plan_text(cleaning.run_clean_accidents_corrected(spark, sf_dir))
    exchange = text.find("Exchange hashpartitioning")
    assert exchange >= 0 and "HashAggregate" in text[exchange:], "duplicates must be combined map-side"


def test_attempt_summary_combines_before_the_shuffle(spark, sf_dir):
    text = plan_text(runlog.run_task_attempt_summary(spark, sf_dir))
    assert _partial_before_exchange(text, "count")
    assert _partial_before_exchange(text, "max_by")


@pytest.mark.parametrize(
    "name",
    ["run_accident_speed_profile", "run_listing_price_by_suburb", "run_retail_pois_by_category",
     "run_poi_coordinate_quality", "run_task_failure_rate"],
)
def test_summaries_combine_before_the_shuffle(spark, sf_dir, name):
    from sparkmart.plans import profiles

    fn = next(getattr(m, name) for m in (profiles, market, intervals) if hasattr(m, name))
    text = plan_text(fn(spark, sf_dir))
    assert _partial_before_exchange(text, "count")


def test_backfill_of_one_date_reads_only_its_range(spark, sf_dir):
    import datetime as dt

    from sparkmart.plans.intervals import daily_task_totals
    from sparkmart.sources.tables import read_source

    totals = daily_task_totals(read_source(spark, sf_dir, "task_instances"), [dt.date(2026, 1, 2)])
    text = spark._jvm.PythonSQLUtils.explainString(totals._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(execution_date" in text and "LessThan(execution_date" in text
