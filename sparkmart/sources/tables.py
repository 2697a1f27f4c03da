"""Source tables: one Parquet file or folder per table under a source folder, or the
tables of a database reached over JDBC.

Every batch job takes its source as either a folder path or a :class:`TableSource`.
Filters and column selections of the jobs reach either kind of source: Parquet scans
receive them as pushed filters, JDBC reads as the ``WHERE`` clause and column list of
the query sent to the database.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union

from pyspark.sql import DataFrame, SparkSession

from .jdbc import JdbcConnection, jdbc_table_scan, pick_partition_column, remote_schema


@dataclass(frozen=True)
class TableSource:
    """Where tables come from: a Parquet folder or a JDBC connection.

    A JDBC table is read in parallel ranges of ``partition_column``; when none is
    given, the first integral (else date or timestamp) column of the table is used.
    """

    source_dir: str | None = None
    jdbc: JdbcConnection | None = None
    partition_column: str | None = None
    num_partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.jdbc is not None:
            column = self.partition_column or pick_partition_column(remote_schema(spark, self.jdbc, table))
            return jdbc_table_scan(spark, self.jdbc, table, column, self.num_partitions)
        if self.source_dir is None:
            raise ValueError("a table source needs a source folder or a JDBC connection")
        return spark.read.parquet(source_path(self.source_dir, table))


Source = Union[str, TableSource]


def source_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read source table ``name`` from a folder path or a :class:`TableSource`."""
    if isinstance(source, TableSource):
        return source.read(spark, name)
    return spark.read.parquet(source_path(source, name))
