"""Embedding operators against brute force, and the rule ensemble on made-up texts, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import hard_negatives as mining
from daybook.llm.hard_negatives import hard_negatives, scores_within, spanning_tree
from daybook.llm.rule_ensemble import STATISTICS, fit_rules, labelled_statistics, score_quality, tree_paths
from daybook.llm.whitening import product_sums, whitened_components

RNG = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, score double"
# Made up: clustered vectors, ties, repeated rows, and rows that can't take part.
VECTORS = [(RNG.normal(0, 0.2, 6) + [i % 3, 0, 0, 1, 0, 0]).astype(np.float32) for i in range(150)]
VECTORS[40:60] = [VECTORS[40]] * 20
ROWS = [(i, [float(c) for c in v], i % 4, "a", 1, 0.0) for i, v in enumerate(VECTORS)]
ODD = [
    (200, None, 1, "a", 1, 0.0), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "a", 1, 0.0),
    (202, [math.nan] + [0.0] * 5, 1, "a", 1, 0.0), (203, [math.inf] + [0.0] * 5, 1, "a", 1, 0.0),
    (204, [], 1, "a", 1, 0.0), (205, [1.0], 1, "a", 1, 0.0),
]


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(ROWS + ODD, SCHEMA).repartition(3)


def expected_negatives(rows, anchors):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(inside[:10])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("at_once, chunk", [(2048, 8192), (4, 7)])
def test_hard_negatives_equal_brute_force(spark, embeddings, monkeypatch, at_once, chunk):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(mining, "CANDIDATES_AT_ONCE", chunk)
    extra = spark.createDataFrame([ROWS[7], ROWS[7], (None, [1.0] * 6, 1, "a", 1, 0.0), (300, [1.0] * 6, None, "a", 1, 0.0)], SCHEMA)
    found = hard_negatives(embeddings.unionAll(extra), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(ROWS, range(0, 150, 10))


def test_hard_negatives_without_rows_or_anchors(spark, embeddings):
    assert hard_negatives(embeddings, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_bounds_skip_rows_outside_the_window():
    """Tight clusters far apart: the bounds must rule rows out, and lose none inside."""
    centres = np.array([[4000, 0, 0], [0, 4000, 0]])
    rows = centres[np.arange(400) % 2] + RNG.integers(-5, 5, (400, 3))
    tree = spanning_tree(rows[:20])
    assert sorted(tree.order) == list(range(20))
    low, high = np.full(20, 10**7), np.full(20, np.inf)
    for anchor, found, scores in scores_within(tree, rows, low, high):
        exact = rows @ rows[anchor]
        assert list(found) == list(np.flatnonzero(exact >= 10**7)) and list(scores) == list(exact[found])


@pytest.mark.parametrize("low, high", [(0, 1), (-90, 90), (-(2**40), 2**40)])
def test_bit_planes_give_exact_sums_of_products(low, high):
    x = RNG.integers(low, high, (130, 5))
    assert (product_sums(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_numpy(embeddings):
    rows = whitened_components(embeddings, components=4, scale=64, offset=1000).collect()
    x = np.floor(64 * np.array(VECTORS, float)).astype(int) + 1000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(rows) == 4 * n and {r["vec_id"] for r in rows} == set(range(n))
    for r in rows:
        assert (r["n"], int(r["deviation"])) == (n, deviation[r["vec_id"]])
        assert abs(r["whitened"]) == pytest.approx(expected[r["vec_id"], r["component"] - 1], abs=1e-9)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame(ROWS[40:50], SCHEMA)).count() == 0


# Made-up texts: prose is good; shouting, symbols and repeated words are not.
def made_up_text(good, rng):
    words = [rng.choice(["river", "stone", "cloud", "moss", "lantern", "orchard", "tide"]) + str(rng.randint(1, 3) * "s") for _ in range(40)]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words), " ".join(w for w in words[:6] for _ in range(7))])


def test_rule_ensemble_separates_held_out_texts(spark):
    rng = random.Random(5)
    texts = [(k, made_up_text(k % 3 > 0, rng), int(k % 3 > 0)) for k in range(400)]
    docs = spark.createDataFrame([(k, t, 9, 9) for k, t, _ in texts], "doc_id long, text string, words int, id_0 int")
    labels = spark.createDataFrame([(k, q) for k, _, q in texts if k < 300] + [(1, None), (None, 1)], "doc_id long, quality int")
    ensemble = fit_rules(labelled_statistics(docs, labels))
    assert ensemble.rules
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, ensemble).collect()}
    right = [(scores[k] >= 0.5) == bool(q) for k, _, q in texts if k >= 300]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x" * 100_000), (3, "a " * 100_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, ensemble).collect())
    assert score_quality(odd, ensemble).count() == 5 and score_quality(odd.limit(0), ensemble).count() == 0


def test_one_label_gives_every_text_the_same_score(spark):
    sample = spark.createDataFrame([(1.0, *[0.0] * len(STATISTICS))] * 3, ["label", *STATISTICS])
    assert fit_rules(sample).rules == {} and fit_rules(sample).bias > 0


def test_tree_paths_keep_the_tighter_limit():
    described = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.0)
     If (feature 0 <= 1.0)
      Predict: 0.0
     Else (feature 0 > 1.0)
      Predict: 1.0
    Else (feature 0 > 2.0)
     Predict: 1.0
"""
    assert tree_paths(described, ["a"]) == ["a <= 2.0D", "a <= 1.0D", "a <= 2.0D AND a > 1.0D", "a > 2.0D"]
