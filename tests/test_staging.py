"""The staged copies the chains leave behind."""

from __future__ import annotations

import datetime as dt
import glob
import os

from sparkmart.plans import market
from sparkmart.plans.cleaning import australian_cleaning_etl
from sparkmart.plans.district_copy import district_copy_report
from sparkmart.plans.market import market_potential_etl

AT = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def _first_line(folder: str) -> str:
    part = sorted(glob.glob(os.path.join(folder, "part-*.csv")))[0]
    with open(part, encoding="utf-8") as fh:
        return fh.readline().rstrip("\n")


def test_market_chains_stage_csv_with_header(spark, small_dir, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    market_potential_etl(spark, small_dir, staging=staging)
    assert _first_line(f"{staging}/favorite_place_extracted").startswith("place_id,title,search_string")
    assert _first_line(f"{staging}/favorite_place_transformed") == "categories_0,total_popular_time"
    assert _first_line(f"{staging}/demografi_extracted").startswith("Provinsi,Kab/Kota,Kecamatan")
    assert _first_line(f"{staging}/demografi_transformed") == "Provinsi,Kab/Kota,Kecamatan,Total_SES_A"
    assert _first_line(f"{staging}/data_services_transformed").startswith("poi_id,poi_name,category,tags")
    assert spark.table("final_etl_airflow.favorite_place").columns == ["categories_0", "total_popular_time"]


def test_cleaning_and_copy_stage_parquet(spark, small_dir, scratch_dir):
    australian_cleaning_etl(spark, small_dir, at=AT, root=scratch_dir)
    for table in ("australian_accident", "australian_property", "australian_population"):
        folder = f"{scratch_dir}/data/final_etl_airflow/{table}"
        extracted = spark.read.parquet(f"{folder}/extracted.parquet")
        transformed = spark.read.parquet(f"{folder}/transformed.parquet")
        assert "extracted_at" not in extracted.columns and transformed.columns[-1] == "extracted_at"
    district_copy_report(spark, small_dir, root=scratch_dir)
    folder = f"{scratch_dir}/data/etl_airflow/district"
    assert "geometry" in spark.read.parquet(f"{folder}/extracted.parquet").columns
    assert "geometry" not in spark.read.parquet(f"{folder}/transformed.parquet").columns
    assert "geometry" not in spark.table("etl_airflow.district").columns


def test_single_market_jobs_stage_and_load(spark, small_dir, monkeypatch, scratch_dir):
    monkeypatch.setattr(market, "fresh_folder", lambda spark, job: f"{scratch_dir}/{job}")
    market.run_favorite_place_extract(spark, small_dir)
    market.run_data_services_extract(spark, small_dir)
    staging = f"{scratch_dir}/{market.MARKET_STAGING}"
    assert _first_line(f"{staging}/favorite_place_extracted").startswith("place_id,title,search_string")
    assert _first_line(f"{staging}/data_services_extracted").startswith("poi_id,poi_name,category,tags")
    for job, table in ((market.run_popular_categories, "favorite_place"), (market.run_retail_pois, "data_services")):
        result = job(spark, small_dir)
        assert _first_line(f"{staging}/{table}_transformed") == ",".join(result.columns)
        assert spark.table(f"final_etl_airflow.{table}").count() == result.count() > 0
