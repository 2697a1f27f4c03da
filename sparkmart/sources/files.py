"""Parquet and CSV scans and sinks.

CSV is written so that it reads back unchanged: quotes are doubled, outer white space is
kept, newlines stay inside quoted fields and timestamps keep their microseconds. The
same options are used for reading, with ``multiLine`` on. A multi-line CSV file cannot
be split, so parallelism comes from writing many part files; Parquet is the default
staging format for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamp layout for CSV text: ISO-8601 with six fractional digits and the offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": CSV_TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": CSV_TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing the last copy, and return the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files with a header, replacing the last copy."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read a CSV folder written by :func:`csv_sink`.

    With a schema the values come back with their types. Without one, every column is
    text, or, with ``infer_schema``, typed by an extra pass over the data (as a
    pandas CSV reader would guess them); prefer a schema on large inputs.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
