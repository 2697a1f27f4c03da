"""Likely foreign keys: pairs of columns where every value of one occurs in the other."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ..operators.columns import col
from ..operators.components import staged
from ..sources.tables import read_source

COMPARED_TABLES = (
    "district", "demografi", "data_services", "poi_deliveries", "favorite_place", "australian_accident",
    "australian_property", "australian_population", "dag_runs", "task_instances",
)
COMPARED_TYPES = (StringType, LongType)
#: Longer texts are compared by their SHA-256.
LONG_TEXT = 64


def column_values(df: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """(column, is_text, value, rows): each distinct value of the columns in ``numbers``, as text, under the column's number."""
    entries = []
    for name, number in numbers.items():
        text = isinstance(df.schema[name].dataType, StringType)
        value = col(name).cast("string")
        if text:
            value = F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("sha256:"), F.sha2(value, 256))).otherwise(value)
        entries.append(F.struct(F.lit(number).alias("column"), F.lit(text).alias("is_text"), value.alias("value")))
    values = df.select(F.inline(F.array(*entries))).where("value IS NOT NULL")
    return values.groupBy("column", "is_text", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_inclusions(spark: SparkSession, source_dir: str, tables: Sequence[str] = COMPARED_TABLES) -> DataFrame:
    """One row per column and column of another table that holds all its values: both names, the distinct values, and whether the latter is a key.

    Each value is shuffled once, to learn the set of columns that hold it. Equal sets are counted together, so pairs of
    columns are formed per set and not per value. NULLs don't count, and a column without values is left out.
    """
    frames = {t: read_source(spark, source_dir, t) for t in tables}
    columns = [(t, f.name) for t, df in frames.items() for f in df.schema.fields if isinstance(f.dataType, COMPARED_TYPES)]
    numbered = {t: {name: i for i, (table, name) in enumerate(columns) if table == t} for t in frames}
    values = reduce(DataFrame.union, [column_values(df, numbered[t]) for t, df in frames.items() if numbered[t]])
    values = staged(values, "column-values")
    own = values.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"), (F.max("rows") == 1).alias("ref_unique"))
    holders = values.groupBy("is_text", "value").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    sets = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("columns", "n", F.explode("columns").alias("column")).select("n", "column", F.explode("columns").alias("ref"))
    shared = pairs.where("column <> ref").groupBy("column", "ref").agg(F.sum("n").alias("shared"))
    names = spark.createDataFrame([(i, *c) for i, c in enumerate(columns)], "column int, table_name string, column_name string")
    described = own.join(names, "column")
    theirs = described.select(
        F.col("column").alias("ref"), F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"), "ref_unique"
    )
    found = shared.join(described.drop("ref_unique"), "column").where("shared = distinct_values").join(theirs, "ref")
    return found.where("table_name <> ref_table").select(
        "table_name", "column_name", "ref_table", "ref_column", "distinct_values", "ref_unique"
    )


def run_column_inclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_inclusions(spark, source_dir)
