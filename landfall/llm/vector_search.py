"""Nearest vectors by an inverted-list index and an adaptive dimension scan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored
from landfall.llm.training import one_per_id

MAX_LISTS = 8192
SAMPLE_ROWS = 30_000
SAMPLE_QUERIES = 300
TARGET_RECALL = 0.97
PART_ROWS = 8192
PART_QUERIES = 16_384
COLUMN_BLOCK = 16
SIGNIFICANCE = 2.1
SEED = 11


@dataclass(frozen=True)
class ListIndex:
    """List centres, a random rotation, and the lists a query must probe."""

    centers: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Lists in order of distance, one row per vector."""
        return np.argsort((self.centers**2).sum(axis=1) - 2 * vectors @ self.centers.T, axis=1, kind="stable")

    def home_lists(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest list of each vector."""
        return _nearest_center(vectors, self.centers)


def _nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of each vector's nearest centre, a block of vectors at a time."""
    squares = (centers**2).sum(axis=1)
    blocks = (vectors[i : i + 1024] for i in range(0, len(vectors), 1024))
    return np.concatenate([np.argmin(squares - 2 * block @ centers.T, axis=1) for block in blocks])


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part in a search.

    Left out are vectors that are NULL, empty or zero, that hold a NULL or
    non-finite component, or whose dimension is not the table's commonest (the
    smaller one on a tie), and rows without an id.
    """
    rows = table.selectExpr(f"CAST(`{key}` AS BIGINT) AS vec_id", f"CAST(`{vector}` AS ARRAY<DOUBLE>) AS vector").where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    )
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def build_index(vectors: DataFrame, seed: int = SEED) -> ListIndex | None:
    """Fit list centres on a bounded hash sample, or None for an empty table.

    The number of lists to probe is the least that finds ``TARGET_RECALL`` of
    the true ten nearest of sampled queries within the sample, where
    neighbours are sparser than in the whole table.
    """
    count = vectors.count()
    share = int(min(1.0, SAMPLE_ROWS / max(1, count)) * (1 << 30))
    picked = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < share)
    picked = one_per_id(picked, "vec_id", "vector").toPandas()
    if picked.empty:
        return None
    sample = _stack(picked.sort_values("vec_id")["vector"])
    random = np.random.default_rng(seed)
    lists = int(min(MAX_LISTS, max(1, count**0.5 // 2), len(sample)))
    centers = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = _nearest_center(sample, centers)
        sums, sizes = np.zeros_like(centers), np.bincount(nearest, minlength=lists)
        np.add.at(sums, nearest, sample)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))[0]
    index = ListIndex(centers, rotation, lists)

    home = index.home_lists(sample)
    queries = random.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)
    place = np.argsort(index.nearest_lists(sample[queries]), axis=1)
    needed = []
    for row, query in enumerate(queries):
        away = ((sample - sample[query]) ** 2).sum(axis=1)
        away[query] = np.inf
        near = np.argsort(away, kind="stable")[: min(10, len(sample) - 1)]
        needed += place[row, home[near]].tolist()
    probes = int(np.quantile(needed, TARGET_RECALL, method="higher")) + 1 if needed else lists
    return ListIndex(centers, rotation, probes)


def scan_list(
    members: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, rotated: np.ndarray, turned: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` members nearest to a query, with exact distances.

    ``rotated`` and ``turned`` are the members and the query in rotated space.
    The first rows set a radius.  The others are read in blocks of columns:
    after each, the partial distance estimates the whole one, and a member is
    dropped once a test rules out, at the set significance, that it lies within
    the radius.  All columns read, the test is the exact comparison.
    """
    size, dims = rotated.shape
    first = min(size, 4 * k + 1)
    known = np.sort(((rotated[:first] - turned) ** 2).sum(axis=1)[ids[:first] != query_id])
    radius = known[k - 1] if len(known) >= k else np.inf
    left = np.flatnonzero(ids != query_id)
    partial = np.zeros(len(left))
    for start in range(0, dims, COLUMN_BLOCK):
        stop = min(start + COLUMN_BLOCK, dims)
        partial += ((rotated[left, start:stop] - turned[start:stop]) ** 2).sum(axis=1)
        slack = (1 + SIGNIFICANCE / stop**0.5) ** 2 if stop < dims else 1 + 1e-9
        near = partial <= radius * slack * stop / dims
        left, partial = left[near], partial[near]
    score = np.sqrt(((members[left] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[left], score))[:k]
    return ids[left][best], score[best]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, part_rows: int = PART_ROWS, part_queries: int = PART_QUERIES
) -> DataFrame:
    """The ``k`` nearest found of every query among all ``vectors``.

    Both tables come from ``usable_vectors``; a row is no candidate for a query
    of its own ``vec_id``.  Each row joins the list of its nearest centre and
    each query probes its nearest lists, more of them where they hold few rows,
    so that a query gets all candidates if there are fewer than ``k``.  The
    number of lists grows with the table.  A long list is cut into parts of
    ``part_rows``, each searched by a task of its own for up to
    ``part_queries`` queries at a time, which is how often its rows are sent.  Equal
    distances rank by ``vec_id``; repeated rows are candidates of their own.
    Rows of ``queries`` that share a ``vec_id`` are one query, by the least of
    their vectors.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance of the original vectors in double precision.
    """
    spark = vectors.sparkSession
    out = "query_id bigint, vec_id bigint, score double"
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=shared.value.home_lists(_stack(batch["vector"])))

    listed = stored(vectors.mapInPandas(assign, "vec_id bigint, vector array<double>, list int"))
    sizes = np.zeros(len(index.centers), np.int64)
    for row in listed.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    least = 20 * k

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = shared.value.nearest_lists(_stack(batch["vector"]))
            enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
            lists = [o[: max(shared.value.probes, n)] for o, n in zip(order, enough)]
            yield batch.assign(list=lists)

    asking = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    probes = asking.mapInPandas(probe, "vec_id bigint, vector array<double>, list array<int>")
    probes = stored(probes).selectExpr("vec_id", "vector", "explode(list) AS list")
    asked = np.zeros(len(sizes), np.int64)
    for row in probes.groupBy("list").count().collect():  # one row per list
        asked[row["list"]] = row["count"]
    parts = spark.createDataFrame(
        pd.DataFrame({"list": np.arange(len(sizes)), "rows": -(-sizes // part_rows), "turns": -(-asked // part_queries)}),
        "list int, rows int, turns int",
    ).where("rows > 0 AND turns > 0")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        mine = f"CAST(pmod(xxhash64(vec_id, 5), {own}) AS INT) AS {own}_part"
        theirs = f"explode(sequence(0, {other} - 1)) AS {other}_part"
        return table.join(F.broadcast(parts), "list").selectExpr("vec_id", "vector", "list", mine, theirs)

    def search(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if members.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, ids = _stack(members["vector"]), members["vec_id"].to_numpy()
        wanted = _stack(asking["vector"])
        rotated, turned = own @ shared.value.rotation, wanted @ shared.value.rotation
        found = []
        for at, query_id in enumerate(asking["vec_id"].tolist()):
            near, score = scan_list(own, ids, wanted[at], query_id, rotated, turned[at], k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": score}))
        return pd.concat(found)

    keys = ["list", "rows_part", "turns_part"]
    partial = dealt(listed, "rows", "turns").groupBy(*keys).cogroup(dealt(probes, "turns", "rows").groupBy(*keys)).applyInPandas(search, out)
    rank = "CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INT) AS rank"
    return partial.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")
