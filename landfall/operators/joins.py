"""Join helpers that broadcast a side only after proving its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) shipped to every executor; a dimension of this
# many short rows stays well under Spark's default 10 MB broadcast threshold.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The bound is checked with a bounded count (at most ``max_rows + 1`` rows
    are read), so a lookup that grows past it falls back to a shuffled join
    instead of exhausting executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_all_if_small(
    frames: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS
) -> list[DataFrame]:
    """:func:`broadcast_if_small` for several lookups, checked in one job.

    One bounded count per frame is unioned into a single small result, so
    the checks cost one Spark job however many lookups a query joins.
    """
    if not frames:
        return []
    counts = None
    for i, df in enumerate(frames):
        one = df.limit(max_rows + 1).groupBy().count().selectExpr(f"{i} AS i", "count AS n")
        counts = one if counts is None else counts.unionByName(one)
    sizes = {r.i: r.n for r in counts.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(frames)]


def lookup_first(dim: DataFrame, key: str, values: Sequence[str], alias_key: str) -> DataFrame:
    """One row per ``key`` of a dimension: its smallest ``values`` tuple.

    Dimensions may state a code twice; a label lookup must not multiply fact
    rows, so it keeps the least (in text order) values of each code.
    """
    best = F.min(F.struct(*[F.col(v) for v in values])).alias("_best")
    out = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias_key)).agg(best)
    return out.select(alias_key, *[F.col(f"_best.{v}").alias(v) for v in values])


def left_lookup(
    facts: DataFrame, dim: DataFrame, on: Column | str | list[str], max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Left join of facts to a lookup, broadcasting the lookup when small."""
    return facts.join(broadcast_if_small(dim, max_rows), on, "left")
