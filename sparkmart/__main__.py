"""Command line: run one job over a source folder.

    python -m sparkmart list
    python -m sparkmart run market_potential_etl --source-dir /data/sources
    python -m sparkmart run retail_pois --source-dir /data/sources --output /data/out/retail_pois

A job's result is shown (``--show`` rows) or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    adhoc,
    bronze,
    cleaning,
    concurrency,
    conflation,
    deliveries,
    density,
    district_copy,
    feeds,
    history,
    incidents,
    inclusions,
    intervals,
    maps,
    market,
    name_match,
    nearby,
    profiles,
    ranking,
    runlog,
)
from .session import build_session
from .sources.files import parquet_sink
from .sources.tables import read_source
from .streaming import deadlines, jobs, live

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "favorite_place_extract": market.run_favorite_place_extract,
    "popular_categories": market.run_popular_categories,
    "demografi_extract": market.run_demografi_extract,
    "ses_by_district": market.run_ses_by_district,
    "data_services_extract": market.run_data_services_extract,
    "retail_pois": market.run_retail_pois,
    "latest_poi_versions": market.run_latest_poi_versions,
    "favorite_place_latest": market.run_favorite_place_latest,
    "retail_pois_by_category": market.run_retail_pois_by_category,
    "poi_coordinate_quality": market.run_poi_coordinate_quality,
    "market_datamart": market.run_market_datamart,
    "market_datamart_corrected": market.run_market_datamart_corrected,
    "market_datamart_sql_file": market.run_market_datamart_sql_file,
    "market_datamart_deduplicated": market.run_market_datamart_deduplicated,
    "market_potential_etl": market.run_market_potential_etl,
    "district_poi_density": density.run_district_poi_density,
    "district_market_ranking": density.run_district_market_ranking,
    "clean_accidents": cleaning.run_clean_accidents,
    "clean_accidents_corrected": cleaning.run_clean_accidents_corrected,
    "clean_properties": cleaning.run_clean_properties,
    "clean_population": cleaning.run_clean_population,
    "clean_population_corrected": cleaning.run_clean_population_corrected,
    "australian_cleaning_etl": cleaning.run_australian_cleaning_etl,
    "accident_speed_profile": profiles.run_accident_speed_profile,
    "listing_price_by_suburb": profiles.run_listing_price_by_suburb,
    "listing_price_history": history.run_listing_price_history,
    "poi_history": history.run_poi_history,
    "poi_conflation": conflation.run_poi_conflation,
    "district_market_map": maps.run_district_market_map,
    "favorite_place_heatmap": maps.run_favorite_place_heatmap,
    "source_profile": feeds.run_source_profile,
    "feed_delivery_delay": feeds.run_feed_delivery_delay,
    "district_copy_report": district_copy.run_district_copy_report,
    "bronze_ingest": bronze.run_bronze_ingest,
    "bronze_ingest_manifest": bronze.run_bronze_ingest_manifest,
    "sql_text_query": adhoc.run_sql_text_query,
    "inspect_table": adhoc.run_inspect_table,
    "csv_round_trip": adhoc.run_csv_round_trip,
    "interval_totals_minutely": intervals.run_interval_totals_minutely,
    "interval_totals_daily_0700_jakarta": intervals.run_interval_totals_daily_0700_jakarta,
    "interval_totals_daily_0930_jakarta": intervals.run_interval_totals_daily_0930_jakarta,
    "interval_totals_friday_two_hourly": intervals.run_interval_totals_friday_two_hourly,
    "missing_intervals": intervals.run_missing_intervals,
    "latest_missing_interval": intervals.run_latest_missing_interval,
    "backfill_partitions": intervals.run_backfill_partitions,
    "task_failure_rate": intervals.run_task_failure_rate,
    "upstream_readiness": runlog.run_upstream_readiness,
    "deadline_status": runlog.run_deadline_status,
    "latest_run_per_dag": runlog.run_latest_run_per_dag,
    "run_record_to_long": runlog.run_run_record_to_long,
    "latest_run_as_long": runlog.run_latest_run_as_long,
    "run_alerts": runlog.run_run_alerts,
    "task_attempt_summary": runlog.run_task_attempt_summary,
    "sensor_wait_seconds": runlog.run_sensor_wait_seconds,
    "conf_json_decode": runlog.run_conf_json_decode,
    "conf_json_encode": runlog.run_conf_json_encode,
    "stream_interval_totals": jobs.run_stream_interval_totals,
    "stream_catchup_ingest": jobs.run_stream_catchup_ingest,
    "stream_retail_pois_ingest": jobs.run_stream_retail_pois_ingest,
    "stream_run_alerts": jobs.run_stream_run_alerts,
    "stream_deadline_status": deadlines.run_stream_deadline_status,
    "delivery_version_match": deliveries.run_delivery_version_match,
    "nearest_retail_pois": nearby.run_nearest_retail_pois,
    "district_name_match": name_match.run_district_name_match,
    "peak_concurrency": concurrency.run_peak_concurrency,
    "failure_incidents": incidents.run_failure_incidents,
    "column_inclusions": inclusions.run_column_inclusions,
    "place_popularity_rank": ranking.run_place_popularity_rank,
    "stream_upstream_readiness": live.run_stream_upstream_readiness,
    "stream_failure_incidents": live.run_stream_failure_incidents,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkmart", description="Run a sparkmart job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source-dir", required=True)
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session()
    if args.output and args.job == "clean_properties":
        # A bad date must fail the job before the earlier output is replaced.
        cleaning.check_run_dates(read_source(spark, args.source_dir, "australian_property"))
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        parquet_sink(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
