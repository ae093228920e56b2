"""Connected components of an edge table that only ever lives in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node near it.

    With ``larger_only`` neighbours above the node move (large stars), else
    the node and its smaller neighbours do (small stars).
    """
    if larger_only:
        near = edges.union(edges.select("b", "a").toDF("a", "b"))
    else:
        near = edges
    least = stored(near.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node"))
    least = least.select("node", F.least("node", "m").alias("m"))
    joined = near.join(least, near["a"] == least["node"])
    if larger_only:
        moved = joined.where("b > a").selectExpr("b AS a", "m AS b")
    else:
        moved = joined.where("b <> m").selectExpr("b AS a", "m AS b").union(least.selectExpr("node AS a", "m AS b"))
    return stored(moved.where("a > b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Every linked node with the least node it can reach.

    ``edges`` has two integer columns, its ends in any order; loops and
    repeated edges do not matter and NULL ends are left out.  Alternates large
    and small stars until each component is one star, a number of rounds that
    grows with the logarithm of the longest path.  Every round is stored, so a
    lost executor costs one round, and a hub's neighbours are spread over
    tasks.  Returns ``node`` and ``component``; an empty table gives none.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while True:
        edges = _stars(_stars(edges, larger_only=True), larger_only=False)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return edges.selectExpr("a AS node", "b AS component").union(edges.selectExpr("b", "b").distinct())
