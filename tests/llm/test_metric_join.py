"""The range join against all pairs, on vectors the test makes up."""

import math

import numpy as np
import pytest

from landfall.llm import metric_join

SCHEMA = "vec_id bigint, embedding array<float>, cell int, node string"


def made_up_vectors():
    """Loose vectors, tight groups, chains of links, copies and odd rows."""
    random = np.random.default_rng(4)
    centres = random.standard_normal((30, 12))
    rows = [c + 0.08 * random.standard_normal(12) for c in centres for _ in range(6)]
    rows += list(random.standard_normal((60, 12)))
    turn = [np.r_[math.cos(a), math.sin(a), np.zeros(10)] for a in np.arange(0, 3, 0.3)]  # each links to the next only
    rows += turn + [turn[0]] * 3 + [5 * turn[0], -turn[0], 1e-30 * turn[4]]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    ids = random.permutation(len(rows) + len(odd)).tolist()
    made = [(i, v if v is None or isinstance(v, list) else [float(x) for x in v], 1, "x") for i, v in zip(ids, [*rows, *odd])]
    return [*made, (ids[0], made[0][1], 2, "y"), (None, [1.0, 2.0], 3, "z")]


def all_pairs(rows):
    """``(vec_id, n_links, component_id)`` of each row, by comparing every pair."""
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    units = [np.float32(v).astype(float) if usable(v) else None for _, v, *_ in rows]
    units = [None if u is None or not u.any() else u / np.linalg.norm(u) for u in units]
    links = [
        [j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95]
        for i, a in enumerate(units)
    ]
    out = []
    for i, row in enumerate(rows):
        seen, left = {i}, [i]
        while left:
            left = [k for j in left for k in links[j] if k not in seen and not seen.add(k)]
        out.append((row[0], len(links[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows", [metric_join.PART_ROWS, 10])
def test_links_equal_all_pairs(spark, part_rows):
    rows = made_up_vectors()
    got = metric_join.same_direction(spark.createDataFrame(rows, SCHEMA), part_rows=part_rows).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == all_pairs(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_usable_vector_gives_no_links(spark):
    table = spark.createDataFrame([(1, None, 1, "x"), (2, [0.0], 1, "x")], SCHEMA)
    assert {tuple(r) for r in metric_join.same_direction(table).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert metric_join.same_direction(table.limit(0)).count() == 0


def test_cells_out_of_reach_hold_no_partner():
    random = np.random.default_rng(8)
    rows = np.repeat(random.standard_normal((40, 3)), 20, axis=0) + 0.05 * random.standard_normal((800, 3))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pivots = metric_join.pick_pivots(rows[::7], 25)
    away = metric_join._distances(rows, pivots)
    home = away.argmin(axis=1)
    inner, outer = (np.array([f(away[home == c, c], initial=i) for c in range(25)]) for f, i in ((np.min, np.inf), (np.max, -np.inf)))
    reach = metric_join.cells_in_reach(rows, pivots, inner, outer, 0.1**0.5)
    a, b = np.nonzero(rows @ rows.T >= 0.95)
    assert reach[a, home[b]].all() and reach.mean() < 0.5
