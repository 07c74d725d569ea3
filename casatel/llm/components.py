"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected with, for every node of `edges` (long columns `a`, `b`).

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself. Both only need each node's minimum, so a node with endless neighbours is no burden,
    and the number of rounds grows with the logarithm of the graph's size."""
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
