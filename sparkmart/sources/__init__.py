"""Reading and writing tables: Parquet, CSV, JDBC, the catalog and SQL text."""

from .catalog import (
    catalog_table_scan,
    ensure_namespace,
    inspect_table,
    qualified,
    quote_name,
    replace_table,
    table_location,
)
from .files import csv_scan, csv_sink, parquet_scan, parquet_sink
from .jdbc import JdbcConnection, jdbc_query_scan, jdbc_sink, jdbc_table_scan
from .sql import sql_file, sql_inline, sql_text_or_file
from .tables import Source, TableSource, read_source, source_path

__all__ = [
    "JdbcConnection",
    "Source",
    "TableSource",
    "catalog_table_scan",
    "csv_scan",
    "csv_sink",
    "ensure_namespace",
    "inspect_table",
    "jdbc_query_scan",
    "jdbc_sink",
    "jdbc_table_scan",
    "parquet_scan",
    "parquet_sink",
    "qualified",
    "quote_name",
    "read_source",
    "replace_table",
    "source_path",
    "sql_file",
    "sql_inline",
    "sql_text_or_file",
    "table_location",
]
