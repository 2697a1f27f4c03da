"""Ad hoc access: SQL text over registered tables, schema inspection, CSV staging round trips."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_folder
from ..sources.catalog import inspect_table
from ..sources.files import csv_scan, csv_sink
from ..sources.sql import sql_text_or_file
from ..sources.tables import read_source

# Statement that lists every district, kept as a file to show file-based SQL.
SELECT_DISTRICT_SQL_FILE = Path(__file__).with_name("select_district.sql")


def run_sql_text_query(spark: SparkSession, source_dir: str, statement: str | Path = SELECT_DISTRICT_SQL_FILE) -> DataFrame:
    """Run SQL text, or the ``.sql`` file it names, with the district source registered."""
    return sql_text_or_file(spark, statement, {"district": read_source(spark, source_dir, "district")})


def run_inspect_table(spark: SparkSession, source_dir: str, table: str = "favorite_place") -> DataFrame:
    """The schema of a source table as rows."""
    return inspect_table(read_source(spark, source_dir, table))


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Stage ``df`` as CSV at ``path`` (replacing the last copy) and read it back typed."""
    return csv_scan(df.sparkSession, csv_sink(df, path), df.schema)


def run_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The POI table after a CSV round trip through a new folder."""
    return csv_round_trip(read_source(spark, source_dir, "data_services"), fresh_folder(spark, "csv_round_trip"))
