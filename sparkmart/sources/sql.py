"""SQL text, inline or kept in a file, run by Spark SQL over registered tables."""

from __future__ import annotations

from pathlib import Path
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its (unqualified) name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_inline(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL text; ``tables`` are registered first, ``args`` bind ``:name`` markers.

    Names resolve case-insensitively and unknown tables raise an analysis error.
    """
    if tables:
        register_views(tables)
    return spark.sql(statement, args=dict(args) if args else None)


def read_statement(path: str | Path) -> str:
    """The statement text of a ``.sql`` file, without a trailing semicolon."""
    text = Path(path).read_text(encoding="utf-8").strip()
    return text[:-1].rstrip() if text.endswith(";") else text


def sql_file(
    spark: SparkSession,
    path: str | Path,
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the statement kept in a ``.sql`` file, read at call time."""
    return sql_inline(spark, read_statement(path), tables, args)


def sql_text_or_file(
    spark: SparkSession,
    statement: str | Path,
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``statement`` as SQL, or as the file it names when it is a ``.sql`` path."""
    if isinstance(statement, Path) or str(statement).strip().lower().endswith(".sql"):
        return sql_file(spark, statement, tables, args)
    return sql_inline(spark, str(statement), tables, args)
