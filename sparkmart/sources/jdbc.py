"""JDBC sources and sinks.

Reads are partitioned: given a numeric, date or timestamp column and its bounds, Spark
issues ``num_partitions`` range queries in parallel instead of one full scan in a single
task. Without a partition column the read falls back to one task, which is only sensible
for small tables. Writes cap the number of concurrent connections with ``writers`` and
batch inserts with ``batch_size``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampType,
)


# Default cap on concurrent reading connections: the database, not the cluster, is the
# limit, so a large cluster must not open one connection per core.
MAX_DEFAULT_READERS = 32


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect; credentials come from the caller, never from code."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.properties)
        return opts


def pick_partition_column(schema: StructType) -> str | None:
    """A column to split a JDBC read on: the first integral column, else the first
    date or timestamp column; ``None`` when the table has neither."""
    for wanted in ((ByteType, ShortType, IntegerType, LongType), (DateType, TimestampType)):
        for f in schema.fields:
            if isinstance(f.dataType, wanted):
                return f.name
    return None


def remote_schema(spark: SparkSession, conn: JdbcConnection, table: str) -> StructType:
    """The table's schema, asked from the database without reading rows."""
    return (
        spark.read.format("jdbc").options(**conn.options())
        .option("query", f"SELECT * FROM {table} WHERE 1 = 0").load().schema
    )


def partition_bounds(
    spark: SparkSession, conn: JdbcConnection, table: str, column: str
) -> tuple[object, object]:
    """Lowest and highest value of ``column``, answered by the database in one query."""
    bounds = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return bounds["lo"], bounds["hi"]


def jdbc_table_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table; with a partition column, in ``num_partitions`` parallel ranges.

    Bounds only shape the ranges (rows outside them are still read); when not given
    they are asked from the database. Without ``num_partitions`` the read uses the
    cluster's parallelism, at most ``MAX_DEFAULT_READERS`` connections.
    """
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
    )
    if partition_column:
        if lower_bound is None or upper_bound is None:
            lower_bound, upper_bound = partition_bounds(spark, conn, table, partition_column)
        if lower_bound is not None and upper_bound is not None:
            parts = num_partitions or min(spark.sparkContext.defaultParallelism, MAX_DEFAULT_READERS)
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(parts))
            )
    return reader.load()


def jdbc_query_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    query: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
) -> DataFrame:
    """Run ``query`` in the database and read its result.

    A partitioned read wraps the query as a derived table, since the ``query`` option
    cannot be combined with a partition column.
    """
    if partition_column:
        return jdbc_table_scan(
            spark, conn, f"({query}) q", partition_column, num_partitions, lower_bound, upper_bound
        )
    return spark.read.format("jdbc").options(**conn.options()).option("query", query).load()


def jdbc_sink(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    writers: int = 4,
    batch_size: int = 1_000,
    mode: str = "overwrite",
    truncate: bool = False,
) -> str:
    """Write ``df`` into a database table with at most ``writers`` connections.

    The writer count is set with a round-robin ``repartition`` rather than
    ``coalesce``: coalescing would also squeeze the upstream scan and transforms into
    ``writers`` tasks, while the shuffle keeps them at full parallelism.
    """
    out = df.repartition(writers) if writers else df
    (
        out.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
        .mode(mode)
        .save()
    )
    return table

