"""Token totals by source, language and tokenizer version, maintained by adding signed changes.

A batch of changes holds rows with ``sign`` 1 (an insert) or -1 (a delete); a revision is both, the old row
and the new one. Each batch is reduced to one row per key and written once; totals are the sum over all
batches. So no document is counted again when others change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.shared import shared_folder
from sparkmart.llm.vocabulary import chunk_encoder

KEYS = ("source", "lang", "tokenizer")
_ROWS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_counts(changes: DataFrame, tokenizer: str, tokenizers: str | None = None) -> DataFrame:
    """One signed row per key of a batch of changes (text, source, lang, sign); a null text has no tokens.

    ``tokenizer`` names the version that counts. Null sources and languages are keys of their own.
    """
    encoder = chunk_encoder(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], ["source", "lang", "sign", "n"])

    sign = F.col("sign").cast("long").alias("sign")
    counted = changes.select("text", "source", "lang", sign).mapInArrow(run, "source string, lang string, sign long, n long")
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens")
    )


class TokenRollup:
    """Totals kept in a folder, with one subfolder per batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _written(self) -> dict[str, str]:
        """Each committed batch and the folder of one finished attempt."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path) or []
        attempts = sorted((f.getPath().getParent() for f in found), key=lambda p: p.toString(), reverse=True)
        return {p.getParent().getName(): p.toString() for p in attempts}

    def commit(self, batch: str, counts: DataFrame) -> bool:
        """Add the signed counts of a batch; false, and no change, if the batch was committed before.

        Each attempt writes a folder of its own, and only one finished attempt of a batch is read. So a
        batch counts once, even if it is sent again or an attempt breaks off.
        """
        name = quote(batch, safe="")
        if name in self._written():
            return False
        counts.write.parquet(f"{self.folder}/{name}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version; keys that sum to nothing have no row."""
        paths = sorted(self._written().values())
        rows = self.spark.read.schema(_ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], _ROWS)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 OR tokens != 0")


def document_token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Totals after all documents were inserted into a new rollup, as one batch."""
    rollup = TokenRollup(spark, f"{shared_folder(spark)}/token-rollup-{uuid.uuid4().hex}")
    changes = spark.read.parquet(f"{folder}/documents.parquet").withColumn("sign", F.lit(1))
    rollup.commit("documents", signed_counts(changes, "byte_bpe_50k", tokenizers))
    return rollup.totals()
