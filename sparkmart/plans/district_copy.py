"""Copy of the district table without its geometry, with a row-count report.

The report counts the loaded warehouse table, not the frame in memory, so it reflects
what a reader of the table sees. The count and its message are computed by Spark from
the table; no rows pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import drop_columns_strict, require_columns
from ..session import warehouse_root
from ..sources.catalog import catalog_table_scan, ensure_namespace, replace_table
from ..sources.files import parquet_scan, parquet_sink
from ..sources.tables import read_source

COPY_NAMESPACE = "etl_airflow"
COPY_TABLE = "district"
GEOMETRY_COLUMN = "geometry"
# The report line, with the row count in plain digits.
REPORT_FORMAT = "<b>Total Rows</b>: <i>%d rows</i><br>"


def copy_report(loaded: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, total_rows and the HTML report message."""
    counted = loaded.agg(F.count(F.lit(1)).alias("total_rows"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.col("total_rows"),
        F.format_string(REPORT_FORMAT, F.col("total_rows")).alias("message"),
    )


def district_copy_report(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Stage the district table, drop its geometry, replace etl_airflow.district and report."""
    staging = (staging or root or warehouse_root(spark)).rstrip("/")
    folder = f"{staging}/data/{COPY_NAMESPACE}/{COPY_TABLE}"
    source = read_source(spark, source_dir, COPY_TABLE)
    require_columns(source, [GEOMETRY_COLUMN])
    ensure_namespace(spark, COPY_NAMESPACE)
    extracted = parquet_scan(spark, parquet_sink(source, f"{folder}/extracted.parquet"))
    transformed = parquet_scan(
        spark, parquet_sink(drop_columns_strict(extracted, [GEOMETRY_COLUMN]), f"{folder}/transformed.parquet")
    )
    name = replace_table(transformed, f"{COPY_NAMESPACE}.{COPY_TABLE}", root)
    return copy_report(catalog_table_scan(spark, name), name)


def run_district_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_copy_report(spark, source_dir)
