"""Classifiers and vector search on made-up rows, held to held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import quality_classifier, quality_rules, toxicity, training, vector_search

WORDS = ["".join(p) for p in product("bdkl", "aeo", "nrst")]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(900):
        text = " ".join(rng.choice(WORDS) for _ in range(40))
        toxic, good = i % 5 == 0, i % 3 != 0
        if toxic:
            text += " " + rng.choice(["grumsel", "grumselant"]) + " " + rng.choice(WORDS)  # an invented slur
        docs.append((i, text if good else text.upper().replace(" ", "!! "), "x"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 20_000, "x")]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, label string"),
        spark.createDataFrame([*labels, (None, 1, 1), (1001, None, None)], "doc_id bigint, quality int, toxic int"),
    )


def test_toxic_words_are_found_in_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity_model(docs, labels)
    rows = docs.select("doc_id", "text", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    for row in rows:
        assert (row.t.score >= toxicity.REJECT_SCORE) == (row.doc_id < 900 and row.doc_id % 5 == 0), row
        spans = [row.text[a:b].lower() for a, b in zip(row.t.span_starts, row.t.span_ends)]
        assert all(s.startswith("grumsel") for s in spans)


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 7, 1, 4])
    emission, moves = rng.normal(size=16) * 2, rng.normal(size=(2, 2))
    chance, expected = toxicity.Chains(lengths).marginals(emission, moves)
    want, pairs = [], np.zeros((2, 2))
    for end, n in zip(np.cumsum(lengths), lengths):
        odds = emission[end - n : end]
        labellings = np.array(list(product([0, 1], repeat=int(n))), int)
        steps = [[moves[a, b] for a, b in zip(row, row[1:])] for row in labellings]
        weight = np.exp([odds @ row + sum(s) for row, s in zip(labellings, steps)])
        weight /= weight.sum()
        want.extend(weight @ labellings)
        for row, w in zip(labellings, weight):
            np.add.at(pairs, (row[:-1], row[1:]), w)
    assert chance == pytest.approx(np.array(want)) and expected == pytest.approx(pairs)


def test_scores_do_not_depend_on_how_texts_are_batched(labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity_model(docs, labels)
    scored = [r.t for r in docs.select(toxicity.toxicity(model, F.col("text")).alias("t")).collect()]
    texts = [r.text or "" for r in docs.select("text").collect()]
    runs = list(toxicity.text_slices(texts, 300))
    assert sum(runs, []) == texts and all(len(run) == 1 or sum(map(len, run)) <= 300 for run in runs)
    for run, first in zip(runs, np.cumsum([0, *map(len, runs)])):
        chances, lengths = toxicity.tag_words(model, run)
        score = toxicity.sigmoid(model.slope * model.evidence(chances, lengths) + model.intercept)
        assert score == pytest.approx([row.score for row in scored[first : first + len(run)]])


def test_a_repeated_id_does_not_swell_a_sample(spark):
    docs = spark.range(5000).selectExpr("if(id < 4900, 1, id) AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    sample, share = training.labelled_sample(docs, labels, "toxic", 4, 2, 10_000, 100)
    rows = sample.collect()
    assert len(rows) == len({r.doc_id for r in rows}) and 0.4 < share < 0.6
    assert {r.text for r in rows if r.doc_id == 1} <= {"text 0"}
    assert all(r.label == r.doc_id % 2 for r in rows)


def test_quality_models_tell_good_text(labelled):
    docs, labels = labelled
    first = quality_classifier.train_quality_model(docs, labels)
    second = quality_rules.train_rule_model(docs, labels)
    rows = docs.select(
        "doc_id", quality_classifier.quality_score(first, F.col("text")).alias("a"),
        quality_rules.quality_rules(second, F.col("text"))["score"].alias("b"),
    ).collect()
    known = [r for r in rows if r.doc_id < 900]
    assert np.mean([(r.a >= 0.5) == (r.doc_id % 3 != 0) for r in known]) > 0.97
    assert np.mean([(r.b >= 0.5) == (r.doc_id % 3 != 0) for r in known]) > 0.97
    assert all(0 <= r.a <= 1 and 0 <= r.b <= 1 for r in rows)


def test_models_without_labels_are_defined(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    model = toxicity.train_toxicity_model(docs, none)
    score = quality_classifier.quality_score(quality_classifier.train_quality_model(docs, none), F.col("text"))
    rules = quality_rules.quality_rules(quality_rules.train_rule_model(docs, none), F.col("text"))
    row = docs.select(toxicity.toxicity(model, F.col("text"))["score"].alias("t"), score.alias("q"), rules["score"].alias("r")).first()
    assert row.t == pytest.approx(0.05) and row.q == pytest.approx(0.5) and row.r == pytest.approx(0.5)


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((5, 32)) * 3
    data = centers[rng.integers(0, 5, 1500)] + rng.standard_normal((1500, 32))
    data[40:80] = data[40]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [float("inf")] * 32]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    usable = vector_search.usable_vectors(table)
    assert usable.count() == 1500
    found: dict[int, list] = {}
    for row in vector_search.nearest_vectors(usable, usable.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    hits = 0
    for query, near in found.items():
        away = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(1500), away)) if i != query][:10]
        hits += len(set(want) & {r.vec_id for r in near})
        assert [r.rank for r in near] == list(range(1, 11))
        assert [r.score for r in near] == pytest.approx([away[r.vec_id] for r in near], abs=1e-12)
    assert len(found) == 30 and hits >= 0.9 * 300
    few = usable.where("vec_id < 4")
    assert vector_search.nearest_vectors(few, few).count() == 12
    assert vector_search.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_a_repeated_query_is_searched_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(40)]
    vectors = vector_search.usable_vectors(spark.createDataFrame([*rows, rows[0]], "vec_id bigint, embedding array<double>"))
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(i, i) for i in range(1, 11)]


def test_lists_cut_into_parts_still_find_the_nearest(spark):
    data = np.random.default_rng(5).standard_normal((900, 6))
    vectors = vector_search.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>"))
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), part_rows=25, part_queries=4).collect()
    assert len({(r.query_id, r.vec_id) for r in found}) == len({(r.query_id, r["rank"]) for r in found}) == len(found) == 450
    hits = 0
    for query in range(0, 900, 20):
        near = np.argsort(((data - data[query]) ** 2).sum(axis=1))[1:11]
        hits += len(set(near.tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 450
