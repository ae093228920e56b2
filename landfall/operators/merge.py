"""Keyed merges over DataFrames: delete-by-match, upsert, append.

Parquet tables cannot ``MERGE`` in place, so a merge is computed as a new
frame (target rows with no staged match, plus every staged row) and written
as a replacement.  Matching is plain equality: a NULL key part never
matches, so NULL-keyed target rows always stay and NULL-keyed staged rows
are always inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small

# Distinct staged keys broadcast to the target scan; beyond this the
# anti-join shuffles both sides on the key (AQE splits skewed keys).
MAX_BROADCAST_KEYS = 1_000_000


def staged_keys(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys of the staged rows."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return staged.select(*keys).where(cond).distinct()


def delete_matching(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Target rows whose key equals the key of no staged row."""
    matches = broadcast_if_small(staged_keys(staged, keys), max_broadcast)
    return target.join(matches, list(keys), "left_anti").select(*target.columns)


def upsert(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Delete target rows matched by a staged key, then insert all staged rows.

    Staged rows sharing a key are all inserted and never deduplicated, so a
    staged group replaces a whole group of target rows (for a non-unique key
    such as a city's race rows).  Columns follow the target's order.
    """
    kept = delete_matching(target, staged, keys, max_broadcast)
    return kept.unionByName(staged.select(*target.columns))


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """All target rows followed by all new rows, duplicates kept."""
    return target.unionByName(rows.select(*target.columns))
