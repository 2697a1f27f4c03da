"""Staged tables and grouped batches, used by several operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-stages-"))
    return spark.sparkContext.getCheckpointDir()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that a lost executor costs no recomputation.

    A join with a staged summary also shuffles both sides for itself, so Spark can split its hot keys.
    """
    path = f"{shared_folder(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_group(
    df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each key, many keys to a task, without a call to Python per key.

    Rows are shuffled and sorted by the keys; a task holds one group and one batch at a time. ``work`` alone holds its
    group, so it can free what it has read.
    """

    def whole(held: list[pa.RecordBatch]) -> pa.Table:
        group = pa.Table.from_batches(held)
        held.clear()
        return group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            columns = [batch.column(k) for k in keys]
            marks = [0]
            if batch.num_rows > 1:
                changed = None
                for c in columns:
                    c = c.to_numpy(zero_copy_only=False)
                    now = c[1:] != c[:-1]
                    changed = now if changed is None else changed | now
                marks += (changed.nonzero()[0] + 1).tolist()
            for start, end in zip(marks, [*marks[1:], batch.num_rows], strict=True):
                if end == start:
                    continue
                key = tuple(c[start].as_py() for c in columns)
                if held and key != last:
                    if (out := work(whole(held))) is not None:
                        yield from out.to_batches()
                last = key
                held.append(batch.slice(start, end - start))
        if held and (out := work(whole(held))) is not None:
            yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
