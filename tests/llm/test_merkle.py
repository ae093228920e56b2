"""The manifest against a plain recursive version, on rows the test makes up."""

import hashlib

import pytest

from landfall.llm import merkle

SCHEMA = "doc_id bigint, source string, text string, part int, path string"


def digest(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def plain_tree(leaves):
    """The top digest, and every leaf's siblings level by level."""
    nodes, paths, under = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append("".join(nodes[j] for j in run if j < k) + "|" + "".join(nodes[j] for j in run if j > k))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    leaf = lambda row: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found, tops = [], []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, paths = plain_tree([leaf(r) for r in members])
        tops.append(top)
        found.append([(r[0], leaf(r), top, p) for r, p in zip(members, paths)])
    root, above = plain_tree(tops)
    return sorted(
        (str(doc_id), leaf, top, root, digest(*(s.replace("|", "") for s in path + above[g])))
        for g, members in enumerate(found) for doc_id, leaf, top, path in members
    )


ODD = [(None, None, None), (None, "b", ""), (7, "b", "x"), (7, "b", "x"), (7, "b", "y\n"), (-3, "é", "日本\n語"), (1, "", "z" * 9000)]


MANY = ODD + [(i, "hot" if i % 3 else f"s{i % 5}", f"t {i}") for i in range(100)]


@pytest.mark.parametrize("rows, levels", [(MANY, 1), (MANY, 7), (ODD[2:3], 7), (ODD[2:5], 7), (ODD[:2], 7)])
def test_manifest_equals_the_recursive_one(spark, rows, levels):
    table = spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA)
    leaves = table.selectExpr("doc_id", "source", "part", "text", f"{merkle.leaf_digest(['doc_id', 'source', 'text'])} AS leaf")
    got = merkle.manifest(leaves, "source", "doc_id", levels=levels).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof"), merkle.folded_root("leaf").alias("folded"), "part"
    ).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root and r.part == 1 for r in got)


def test_manifest_of_an_empty_table_is_empty_and_a_changed_row_misses_the_root(spark):
    rows = spark.createDataFrame([(i, "a", f"line\n{i}", 1, "p") for i in range(5)], SCHEMA)
    leaves = rows.selectExpr("doc_id", "source", f"{merkle.leaf_digest(['text'])} AS leaf", f"{merkle.leaf_digest(['upper(text)'])} AS changed")
    proofs = merkle.manifest(leaves, "source", "doc_id")
    assert proofs.where(merkle.folded_root("changed") == merkle.folded_root("leaf")).count() == 0
    assert merkle.manifest(leaves.limit(0), "source", "doc_id").count() == 0
