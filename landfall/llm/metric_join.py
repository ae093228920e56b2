"""Groups of vectors pointing the same way, by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.storage import written

MIN_COSINE = 0.95
ROWS_PER_CELL = 16_384
CELLS = (16, 1024)
PART_ROWS = 8192
BLOCK_ROWS = 512
_SLACK = 1e-9
_USABLE = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"


def _units(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; scaled first, so that squares neither overflow nor vanish."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def pick_pivots(sample: np.ndarray, cells: int) -> np.ndarray:
    """Vectors of a sample, each the farthest from those picked before it."""
    picked = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(picked) < min(cells, len(sample)) and nearest.max() > _SLACK:
        picked.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[picked[-1:]])[:, 0])
    return sample[picked]


def cells_in_reach(rows: np.ndarray, pivots: np.ndarray, inner: np.ndarray, outer: np.ndarray, radius: float) -> np.ndarray:
    """Which cells can hold a vector within ``radius`` of each row.

    Members of a cell lie between ``inner`` and ``outer`` from its pivot and no
    nearer to any other pivot.  By the triangle inequality a row farther than
    ``radius`` from that ring, or from the plane halfway between its own pivot
    and the cell's, is too far from every member.
    """
    away = _distances(rows, pivots)
    home = away.argmin(axis=1)
    own = away[np.arange(len(rows)), home][:, None]
    between = np.maximum(_distances(pivots, pivots)[home], _SLACK)
    beyond_plane = (away**2 - own**2) / (2 * between)
    near = (beyond_plane <= radius + _SLACK) & (away <= outer + radius + _SLACK) & (away >= inner - radius - _SLACK)
    near[np.arange(len(rows)), home] = True
    return near


def linked_rows(
    home: np.ndarray, home_nodes: np.ndarray, others: np.ndarray, nodes: np.ndarray, copies: np.ndarray, limit: float
) -> pd.DataFrame:
    """Links from ``home`` to ``others``: counts, and edges that connect the linked.

    A row's own node is no link.  Returns ``a``, ``b`` and ``links``: for each
    linked row of ``home`` its copies-weighted count with one linked node, and
    for each group of linked ``others`` a star of edges that count nothing.
    """
    group = np.arange(len(others))
    found = []
    for start in range(0, len(home), BLOCK_ROWS):
        own = home_nodes[start : start + BLOCK_ROWS]
        near = (home[start : start + BLOCK_ROWS] @ others.T >= limit) & (own[:, None] != nodes)
        for row in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[row])
            found.append((own[row], nodes[linked[0]], copies[linked].sum()))
            groups = np.unique(group[linked])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    moved = group != np.arange(len(others))
    stars = pd.DataFrame({"a": nodes[moved], "b": nodes[group[moved]], "links": 0})
    return pd.concat([pd.DataFrame(found, columns=["a", "b", "links"]), stars]).astype("int64")


def _links(distinct: DataFrame, min_cosine: float, part_rows: int) -> DataFrame:
    """``a``, ``b``, ``links`` (see ``linked_rows``) among vectors of one dimension.

    ``distinct`` is a stored table of ``node``, ``vector`` and ``copies``.
    """
    spark = distinct.sparkSession
    radius = (2 - 2 * min_cosine) ** 0.5
    count = distinct.count()
    cells = int(np.clip(count // ROWS_PER_CELL, *CELLS))
    share = int(min(1.0, 16 * cells / max(1, count)) * (1 << 30))
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= share).select("node", "vector").toPandas()
    if sample.empty:
        sample = distinct.select("node", "vector").limit(1).toPandas()
    pivots = spark.sparkContext.broadcast(pick_pivots(_units(sample.sort_values("node")["vector"]), cells))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _distances(_units(batch["vector"]), pivots.value)
                yield pd.DataFrame({"cell": away.argmin(axis=1), "away": away.min(axis=1)})

    ring = distinct.select("vector").mapInPandas(settle, "cell int, away double").groupBy("cell").agg(
        F.min("away").alias("inner"), F.max("away").alias("outer")
    )
    inner, outer = np.full(len(pivots.value), np.inf), np.full(len(pivots.value), -np.inf)
    for row in ring.collect():  # one row per cell
        inner[row["cell"]], outer[row["cell"]] = row["inner"], row["outer"]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _units(batch["vector"])
                reach = cells_in_reach(rows, pivots.value, inner, outer, radius)
                home = _distances(rows, pivots.value).argmin(axis=1)
                yield batch.assign(home=home, cells=[np.flatnonzero(r) for r in reach])

    placed = written(distinct.mapInPandas(visit, "node bigint, vector array<double>, copies bigint, home int, cells array<int>"), "cells")
    sizes = placed.selectExpr("explode(cells) AS cell", "home").groupBy("cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / part_rows).alias("home_parts"), F.ceil(F.count("*") / part_rows).alias("parts")
    )
    sizes = F.broadcast(spark.createDataFrame(sizes.toPandas(), "cell int, home_parts int, parts int"))  # one row per cell

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one part of their side, and once for each part of the other."""
        return rows.join(sizes, "cell").selectExpr(
            "node AS row", "vector AS of", "copies AS times", "cell", f"CAST(pmod(xxhash64(node), {own}) AS INT) AS {own}_at", f"explode(sequence(0, {other} - 1)) AS {other}_at"
        )

    def compare(home: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if home.empty or others.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        sides = [home["row"].to_numpy(), _units(others["of"]), others["row"].to_numpy(), others["times"].to_numpy()]
        return linked_rows(_units(home["of"]), *sides, min_cosine)

    keys = ["cell", "home_parts_at", "parts_at"]
    at_home = dealt(placed.withColumnRenamed("home", "cell"), "home_parts", "parts")
    coming = dealt(placed.selectExpr("node", "vector", "copies", "explode(cells) AS cell"), "parts", "home_parts")
    return at_home.groupBy(*keys).cogroup(coming.groupBy(*keys)).applyInPandas(compare, "a bigint, b bigint, links bigint")


def same_direction(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS
) -> DataFrame:
    """Each row's links and the least id that it can reach by links.

    Two rows link if the cosine of their vectors, in double precision, is at
    least ``min_cosine`` (over 0).  On vectors of length one that is a range
    join by Euclidean distance.  Each vector belongs to the cell of its nearest
    pivot and visits the cells that the triangle inequality leaves in reach, so
    its cell sees all its partners and counts them; cells join independently,
    and a large one is cut into parts that meet pair by pair.  Equal vectors
    are compared once, as one.  Close groups meet in few cells; where vectors
    are spread evenly over many dimensions, most cells stay in reach of each
    other and the comparisons grow with the square of the distinct vectors.

    Repeated rows are rows of their own and link with each other.  Vectors that
    are NULL, empty or zero, or hold a NULL or non-finite component, link with
    nothing, and so do vectors of different dimensions.  Other columns are
    ignored; an empty table gives an empty result.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` and ``kept`` (``vec_id`` is the ``component_id``).
    """
    rows = table.selectExpr(f"CAST(`{key}` AS BIGINT) AS vec_id", f"CAST(`{vector}` AS ARRAY<DOUBLE>) AS vector")
    distinct = rows.where(_USABLE).groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = None
    for size in distinct.select(F.size("vector").alias("size")).distinct().collect():  # dimensions: most often one
        links = _links(distinct.where(F.size("vector") == size["size"]).select("node", "vector", "copies"), min_cosine, part_rows)
        found = links if found is None else found.unionAll(links)
    if found is None:
        return rows.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    found = written(found, "links")
    groups = written(components(found.where("a <> b").select("a", "b")), "groups")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    least = distinct.join(groups, "node").groupBy("component").agg(F.min("least").alias("first"))
    members = groups.join(least, "component").join(counts, "node", "left").select("node", "first", "links")
    nodes = distinct.join(members, "node", "left").selectExpr(
        "vector AS of", "copies - 1 + coalesce(links, 0) AS links", "coalesce(first, least) AS first"
    )
    joined = rows.join(written(nodes, "linked"), F.col("vector") == F.col("of"), "left")
    return joined.selectExpr("vec_id", "coalesce(links, 0L) AS n_links", "coalesce(first, vec_id) AS component_id").withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
