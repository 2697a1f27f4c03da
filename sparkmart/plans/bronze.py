"""Bronze ingest: copy source tables into the ``bronze`` layer, stamped and without geometry.

The source is a JDBC table (read in parallel ranges of a partition column) or a
Parquet source folder; the target is a JDBC database (with a capped writer count and
batch size) or the warehouse catalog. Run one table from the command line::

    python -m sparkmart.plans.bronze --table district --source-dir /data/sources
    python -m sparkmart.plans.bronze --table district \
        --source-url jdbc:postgresql://db/src --source-user u --source-password p \
        --target-url jdbc:redshift://wh/dw --target-user u --target-password p \
        --partition-column district_id --writers 4 --batch-size 25
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.columns import audit_stamp, drop_columns_if_present
from ..session import resolve_at
from ..sources.catalog import catalog_table_scan, replace_table
from ..sources.jdbc import JdbcConnection, jdbc_sink, jdbc_table_scan
from ..sources.tables import TableSource
from .manifest import DEFAULT_PARALLEL_CHAINS, run_chains

BRONZE_NAMESPACE = "bronze"
GEOMETRY_COLUMN = "geometry"

# Every source table of the project, the default manifest.
BRONZE_MANIFEST = (
    "district",
    "demografi",
    "data_services",
    "favorite_place",
    "australian_accident",
    "australian_property",
    "australian_population",
    "dag_runs",
    "task_instances",
)


# The source of a bronze copy: a Parquet folder or a JDBC connection.
BronzeSource = TableSource


@dataclass(frozen=True)
class BronzeTarget:
    """Where a table goes: a JDBC database or the warehouse catalog (``jdbc=None``)."""

    jdbc: JdbcConnection | None = None
    writers: int = 4
    batch_size: int = 1_000
    root: str | None = None


def bronze_frame(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The rows as written: geometry dropped if present, ``extracted_at`` appended."""
    return audit_stamp(drop_columns_if_present(df, [GEOMETRY_COLUMN]), at)


def bronze_ingest(
    spark: SparkSession,
    table: str,
    source: BronzeSource,
    target: BronzeTarget = BronzeTarget(),
    at: dt.datetime | None = None,
    show_schema: bool = True,
) -> DataFrame:
    """Copy ``table`` into ``bronze.<table>`` and return the rows as written."""
    out = bronze_frame(source.read(spark, table), resolve_at(at))
    if show_schema:
        out.printSchema()
    name = f"{BRONZE_NAMESPACE}.{table}"
    if target.jdbc is not None:
        jdbc_sink(out, target.jdbc, name, writers=target.writers, batch_size=target.batch_size)
        return jdbc_table_scan(spark, target.jdbc, name)
    replace_table(out, name, target.root)
    return catalog_table_scan(spark, name)


def bronze_ingest_manifest(
    spark: SparkSession,
    source: BronzeSource,
    manifest: Sequence[str] = BRONZE_MANIFEST,
    target: BronzeTarget = BronzeTarget(),
    at: dt.datetime | None = None,
    parallel: int = DEFAULT_PARALLEL_CHAINS,
) -> DataFrame:
    """Copy every manifest table independently; report rows written and status per table.

    A table that fails gets status 'failed' and NULL rows; the others still load.
    """
    at = resolve_at(at)

    def copy(table: str) -> int:
        return bronze_ingest(spark, table, source, target, at, show_schema=False).count()

    report = [
        (table, rows, "loaded" if error is None else "failed")
        for table, rows, error in run_chains(list(manifest), copy, parallel)
    ]
    return spark.createDataFrame(report, "table_name string, total_rows bigint, status string")


def run_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_ingest(spark, "district", BronzeSource(source_dir=source_dir))


def run_bronze_ingest_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_ingest_manifest(spark, BronzeSource(source_dir=source_dir))


def _connection(args: argparse.Namespace, side: str) -> JdbcConnection | None:
    url = getattr(args, f"{side}_url")
    if not url:
        return None
    return JdbcConnection(
        url=url,
        user=getattr(args, f"{side}_user"),
        password=getattr(args, f"{side}_password"),
        driver=getattr(args, f"{side}_driver"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Copy one table into the bronze layer.")
    parser.add_argument("--table", required=True)
    parser.add_argument("--source-dir")
    for side in ("source", "target"):
        parser.add_argument(f"--{side}-url")
        parser.add_argument(f"--{side}-user")
        parser.add_argument(f"--{side}-password")
        parser.add_argument(f"--{side}-driver")
    parser.add_argument("--partition-column")
    parser.add_argument("--num-partitions", type=int)
    parser.add_argument("--writers", type=int, default=4)
    parser.add_argument("--batch-size", type=int, default=1_000)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"bronze-{args.table}").getOrCreate()
    source = BronzeSource(args.source_dir, _connection(args, "source"), args.partition_column, args.num_partitions)
    target = BronzeTarget(_connection(args, "target"), args.writers, args.batch_size)
    bronze_ingest(spark, args.table, source, target)


if __name__ == "__main__":
    main()
