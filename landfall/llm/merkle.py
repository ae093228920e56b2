"""Merkle manifest of a table: one root digest, and a proof for every row.

Rows become leaves.  The leaves of a group (a source, say) form a tree whose
top is the group's subroot, and the subroots form one more tree up to the root.
Digests are SHA-256 of their inputs' lower-case hex text, ``RUN`` nodes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import written

RUN = 3
BLOCK_LEVELS = 7
_LEVEL_BITS = 6
_TOP_TREE = -1
_NODES = "tree bigint, node bigint, up_tree bigint, up_node bigint, path array<struct<before: binary, after: binary>>, digest binary, left_over bigint"


def leaf_digest(values: Sequence[str]) -> str:
    """SQL for the digest of a row's values, given as SQL expressions.

    Each value is written as its byte count, a colon and its text, or as ``-``
    where it is NULL, so that no two different rows share an input.
    """
    texts = (f"CAST({value} AS STRING)" for value in values)
    return f"sha2(concat({', '.join(f"coalesce(concat(octet_length({t}), ':', {t}), '-')" for t in texts)}), 256)"


def positions(rows: DataFrame, within: str, by: Sequence[str]) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their group, and its ``size``.

    Rows are dealt to tasks by ranges of the order and stored, so that no task
    has to hold a whole group; ranges then shift by the rows before them.
    """
    dealt = written(rows.repartitionByRange(within, *by).withColumn("part", F.spark_partition_id()), "ranges")
    counts = dealt.groupBy(F.col(within).alias("of"), F.col("part").alias("in_part")).count()
    starts = counts.selectExpr(
        "of", "in_part",
        "sum(count) OVER (PARTITION BY of ORDER BY in_part) - count AS start",
        "sum(count) OVER (PARTITION BY of) AS size",
    )
    own = f"row_number() OVER (PARTITION BY {within}, part ORDER BY {', '.join(by)})"
    ranked = dealt.selectExpr("*", f"{own} AS own")
    joined = ranked.join(starts, ranked[within].eqNullSafe(starts["of"]) & (ranked["part"] == starts["in_part"]))
    return joined.selectExpr(*(f"`{c}`" for c in rows.columns), "start + own - 1 AS position", "size")


def _node(level: int, position: int) -> int:
    return position << _LEVEL_BITS | level


def _raised(nodes: DataFrame, level: int, levels: int) -> DataFrame:
    """Up to ``levels`` levels above ``nodes``, built block by block.

    Every node below the last level built comes out with its siblings and its
    parent; the last one of a block with its digest and the number of nodes
    that its tree has left on that level.
    """
    width = RUN**levels

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for tree, block, size, digests in zip(batch["tree"], batch["block"], batch["size"], batch["digests"]):
                first, at, digests = block * width, level, list(digests)
                while size > 1 and at < level + levels:
                    above, size = [], -(-size // RUN)
                    # A group's subroot is a leaf of the top tree; above the root is nothing.
                    up = None if size > 1 else (None, None) if tree == _TOP_TREE else (_TOP_TREE, _node(0, tree))
                    for start in range(0, len(digests), RUN):
                        run = digests[start : start + RUN]
                        parent = up or (tree, _node(at + 1, (first + start) // RUN))
                        for k in range(len(run)):
                            siblings = {"before": b"".join(run[:k]), "after": b"".join(run[k + 1 :])}
                            found.append((tree, _node(at, first + start + k), *parent, [siblings], None, None))
                        above.append(hashlib.sha256("".join(d.hex() for d in run).encode()).digest())
                    digests, first, at = above, first // RUN, at + 1
                found.append((tree, _node(at, first), None, None, None, digests[0], size))
            out = pd.DataFrame(found, columns=["tree", "node", "up_tree", "up_node", "path", "digest", "left_over"])
            yield out.astype({c: "Int64" for c in ("up_tree", "up_node", "left_over")})

    blocks = nodes.groupBy("tree", F.expr(f"position DIV {width}").alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("members")
    )
    return written(blocks.selectExpr("tree", "block", "size", "members.digest AS digests").mapInPandas(build, _NODES), "nodes")


def _trees(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """All nodes with a parent, and ``tree`` and ``digest`` of each tree's top.

    ``leaves`` has ``tree``, ``position``, ``size`` (leaves of the tree) and ``digest``.
    """
    parts, level = [_raised(leaves, 0, levels)], 0
    while (open_nodes := parts[-1].where("left_over > 1")).take(1):
        level += levels
        higher = open_nodes.selectExpr("tree", f"node DIV {1 << _LEVEL_BITS} AS position", "left_over AS size", "digest")
        parts.append(_raised(higher, level, levels))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    linked = every.where("path IS NOT NULL").select("tree", "node", "up_tree", "up_node", "path")
    return linked, every.where("left_over = 1").select("tree", "digest")


def _jumped(walkers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each walker moved to where the node it stands on points, path and all."""
    steps = nodes.select(
        F.col("tree").alias("at_tree"), F.col("node").alias("at_node"), F.col("up_tree").alias("to_tree"),
        F.col("up_node").alias("to_node"), F.col("path").alias("more"),
    )
    rest = [c for c in walkers.columns if c not in ("up_tree", "up_node", "path")]
    moved = walkers.where("up_node IS NOT NULL").join(
        steps, (F.col("up_tree") == F.col("at_tree")) & (F.col("up_node") == F.col("at_node"))
    ).selectExpr(*rest, "to_tree AS up_tree", "to_node AS up_node", "concat(path, more) AS path")
    return moved.unionAll(walkers.where("up_node IS NULL").select(moved.columns))


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with their ``subroot``, the table's ``root`` and their ``path``.

    ``leaf`` holds each row's digest as hex text.  Within a ``group`` leaves
    stand in ascending ``order``, NULL first, ties by digest, so repeated rows
    are leaves of their own; a NULL group is a group, and comes first.  Groups
    are in ascending order of their UTF-8 bytes.  A tree's last run may be
    short, down to a single node, which is digested like any other.

    ``path`` holds a row's siblings before and after it from its run up to the
    root.  It grows by pointer jumping: every node starts with its own siblings
    and its parent; joining the nodes with themselves doubles how far each
    points and appends the siblings passed, so the joins grow with the
    logarithm of the depth.  An empty table gives an empty result.
    """
    kept = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    kept = kept.selectExpr("row", f"row.`{group}` AS own_group", f"row.`{order}` AS own_order", f"unhex(row.`{leaf}`) AS digest")
    placed = positions(written(kept, "rows"), "own_group", ["own_order", "digest"])
    groups = written(placed.where("position = 0").selectExpr("own_group AS name", "0 AS all_groups"), "groups")
    numbered = positions(groups, "all_groups", ["name"]).selectExpr("name", "position AS tree", "size AS trees")
    leaves = written(
        placed.join(numbered, placed["own_group"].eqNullSafe(numbered["name"])).select("row", "tree", "position", "size", "digest", "trees"), "leaves"
    )
    nodes, subroots = _trees(leaves, levels)
    trees = groups.count()
    top_nodes, root = _trees(subroots.selectExpr(f"{_TOP_TREE}L AS tree", "tree AS position", f"{trees}L AS size", "digest"), levels)
    root = root.first()
    if root is None:
        empty = "CAST(NULL AS STRING) AS subroot", "CAST(NULL AS STRING) AS root", "CAST(NULL AS ARRAY<STRUCT<before: BINARY, after: BINARY>>) AS path"
        return leaves.selectExpr("row.*", *empty)

    nodes = nodes.unionAll(top_nodes)
    # A lone leaf is its group's subroot, and a lone subroot is the root.
    stands = [
        f"CASE WHEN size > 1 THEN tree WHEN trees > 1 THEN {_TOP_TREE}L END AS up_tree",
        f"CASE WHEN size > 1 THEN position * {1 << _LEVEL_BITS} WHEN trees > 1 THEN tree * {1 << _LEVEL_BITS} END AS up_node",
    ]
    walkers = leaves.selectExpr("row", "tree AS own_tree", *stands, "CAST(array() AS ARRAY<STRUCT<before: BINARY, after: BINARY>>) AS path")
    if trees == 1:
        nodes = nodes.withColumns({c: F.when(F.col("up_tree") != _TOP_TREE, F.col(c)) for c in ("up_tree", "up_node")})
    walkers = written(_jumped(walkers, nodes), "walkers")
    nodes = nodes.where(f"node % {1 << _LEVEL_BITS} > 0 OR tree = {_TOP_TREE}")  # no one points to leaves any more
    while walkers.where("up_node IS NOT NULL").take(1):
        nodes = written(_jumped(nodes, nodes), "nodes")
        walkers = written(_jumped(walkers, nodes), "walkers")
    tops = subroots.selectExpr("tree AS own_tree", "lower(hex(digest)) AS subroot")
    return walkers.join(tops, "own_tree").select("row.*", "subroot", F.lit(root["digest"].hex()).alias("root"), "path")


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings of a path, from the leaf's run to the root."""
    return F.expr(f"sha2(array_join(transform({path}, s -> lower(hex(concat(s.before, s.after)))), ''), 256)")


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest leads to by its path."""
    step = "sha2(concat(lower(hex(s.before)), node, lower(hex(s.after))), 256)"
    return F.expr(f"aggregate({path}, {leaf}, (node, s) -> {step})")
