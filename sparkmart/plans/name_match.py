"""District names written by hand, matched with the official names, misspelt ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import staged
from ..sources.tables import read_source

MOST_EDITS = 2


def tidy_name(c: Column) -> Column:
    """A name as it is compared: upper-case, single spaces, none outside. A blank name is empty."""
    return F.trim(F.regexp_replace(F.upper(c), r"(?U)\s+", " "))


def shortened(c: Column, most: int = MOST_EDITS) -> Column:
    """A text and all that is left of it after deleting up to ``most`` of its characters, each once."""
    kept = F.array(c)
    left = kept

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    for _ in range(most):
        left = F.array_distinct(F.flatten(F.transform(left, without_one)))
        kept = F.concat(kept, left)
    return F.array_distinct(kept)


def match_names(written: DataFrame, official: DataFrame) -> DataFrame:
    """(written_name, official_name, edits) for each of ``written`` (written_name) that is at most two edits from an ``official`` (official_name).

    Only the nearest official names are returned, all of them if several are equally near. A name that is spelt right
    needs no search. Of the others, two names within two edits have a text in common after deleting up to two characters
    from each, so they meet there, and only those that meet are compared.
    """
    right = written.join(official, F.col("written_name") == F.col("official_name")).withColumn("edits", F.lit(0))
    longest = official.agg(F.max(F.length("official_name"))).first()[0] or 0
    wrong = written.join(official, F.col("written_name") == F.col("official_name"), "left_anti")
    # A much longer text has no match, however much of it is deleted.
    wrong = wrong.where(F.length("written_name") <= longest + MOST_EDITS)
    ours = wrong.select("written_name", F.explode(shortened(F.col("written_name"))).alias("left"))
    theirs = official.select("official_name", F.explode(shortened(F.col("official_name"))).alias("also_left"))
    met = ours.join(theirs, F.col("left") == F.col("also_left")).select("written_name", "official_name").distinct()
    near = met.withColumn("edits", F.levenshtein("written_name", "official_name")).where(F.col("edits") <= MOST_EDITS)
    fewest = F.min("edits").over(Window.partitionBy("written_name"))
    return right.union(near.withColumn("fewest", fewest).where("edits = fewest").drop("fewest"))


def district_name_match(survey_forms: DataFrame, district: DataFrame) -> DataFrame:
    """Each distinct written name with its official names, the edits between them and its number of forms."""
    written = survey_forms.select(tidy_name(F.col("district")).alias("written_name")).where("written_name <> ''")
    written = staged(written.groupBy("written_name").agg(F.count(F.lit(1)).alias("forms")), "written-names")
    official = district.select(tidy_name(F.col("district_name")).alias("official_name")).where("official_name <> ''")
    found = match_names(written.select("written_name"), staged(official.distinct(), "official-names"))
    found = found.withColumnRenamed("written_name", "of")
    return written.join(found, F.col("written_name") == F.col("of"), "left").select("written_name", "official_name", "edits", "forms")


def run_district_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_name_match(read_source(spark, source_dir, "survey_forms"), read_source(spark, source_dir, "district"))
