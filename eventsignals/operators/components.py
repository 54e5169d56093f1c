"""Groups of linked rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.session import new_run_dir


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, first``: for every linked node, the smallest node that links lead to.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far every round.  Each
    round is written to the shared folder; only the number of labels that
    changed reaches the driver.  Nodes can have any type that has an order.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "linked_groups")

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node != other")
    edges = stored(pairs.union(pairs.select("other", "node")).distinct())
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("first")))
    while True:
        heard = edges.join(labels.select(F.col("node").alias("other"), "first"), "other") \
            .groupBy("node").agg(F.min("first").alias("_heard"))
        nearer = labels.join(heard, "node").select("node", "first", F.least("first", "_heard").alias("_next"))
        jumps = labels.select(F.col("node").alias("_next"), F.col("first").alias("_jump"))
        moved = stored(nearer.join(jumps, "_next").select(
            "node", F.least("_next", "_jump").alias("first"), (F.least("_next", "_jump") != F.col("first")).alias("moved")))
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels
