"""Warehouse tables in the Spark catalog.

Each warehouse table is a Parquet table registered under ``<namespace>.<table>`` whose
files live under ``<root>/<namespace>/<table>``. Each load writes a new folder there and
then points the catalog at it, so frames that still read an earlier load keep their files.
Folders of earlier loads stay until their retention period is over; removing them is left to
the storage's own rules.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType, StringType, BooleanType

from ..session import warehouse_root


def quote_name(name: str) -> str:
    """Backtick-quote one identifier; punctuation and spaces stay part of the name."""
    return "`" + name.replace("`", "``") + "`"


def qualified(name: str) -> str:
    """Quote a possibly namespace-qualified table name part by part."""
    return ".".join(quote_name(part) for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace in the session catalog if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a warehouse table under ``root`` (default: the session warehouse)."""
    base = (root or warehouse_root(spark)).rstrip("/")
    return base + "/" + "/".join(name.split("."))


_registering = threading.Lock()


def load_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Load ``df`` as the new content of warehouse table ``name`` and return a frame over it.

    The namespace is created when absent. The frame reads this load's own files, whatever
    is loaded into the table later.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    path = f"{table_location(spark, name, root)}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(path)
    with _registering:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
        spark.catalog.createTable(qualified(name), path=path, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(qualified(name))
    return spark.read.parquet(path)


def replace_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Load ``df`` as the new content of warehouse table ``name`` and return its name."""
    load_table(df, name, root, partition_by)
    return name


def catalog_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a (namespace-qualified) warehouse table."""
    return spark.table(qualified(name))


INSPECT_SCHEMA = StructType(
    [
        StructField("ordinal", IntegerType(), False),
        StructField("col_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def inspect_table(df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: ordinal, col_name, data_type, nullable.

    Only the schema is read, never the data, so the result is one row per column.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, INSPECT_SCHEMA)
