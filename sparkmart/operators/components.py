"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import fresh_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, f"staged/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node that links reach.

    In each round a node learns the smallest label among its neighbours and passes it on to the node that its own
    label names, so whole groups move to a smaller label at once. Then it takes the label of its label. A chain of
    5,000 nodes takes about 13 rounds, whatever their order. Rows stay distributed throughout.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = staged(both.where("a != b").distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component"))
    total = None
    while True:
        seen = Observation()
        weight = F.sum(F.col("component").cast("decimal(38,0)"))
        labels = staged(labels.observe(seen, weight.alias("total"), F.count(F.lit(1)).alias("rows")), "labels")
        now = seen.get["total"]
        if now is None or now == total:
            return labels
        total = now
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "component", "near")
        own = lower.select(F.col("node").alias("head"), F.least("component", "near").alias("beyond"))
        passed = lower.select(F.col("component").alias("head"), F.col("near").alias("beyond"))
        heads = own.union(passed).groupBy("head").agg(F.min("beyond").alias("beyond"))
        labels = lower.join(heads, F.col("component") == F.col("head")).select(
            "node", F.least("component", "near", "beyond").alias("component")
        )
