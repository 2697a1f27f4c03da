"""Prepare a corpus for training: filter by quality, remove copies and repeats, redact secrets, and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as
the next stage's ``docs``. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import jaccard_join, packing, paragraph_dedup, quality_rules, secret_scan
from sparkmart.llm.shared import shared_folder
from sparkmart.llm.vocabulary import marked_encoder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules.keep_good(docs, labels)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates; documents without an id stay."""
    return jaccard_join.keep_one(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has too."""
    return paragraph_dedup.without_repeats(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with a mark in place of each secret."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the texts in training sequences."""
    return packing.pack_documents(docs, marked_encoder())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", remove_repeats),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's output stays in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
