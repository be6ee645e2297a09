"""Quality and toxicity models, and vector search against brute force."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm.quality_model import (encode_passages, fit, forward, gradients, learn_quality,
                                         quality)
from starweave.llm.samples import labelled_texts
from starweave.llm.toxicity import learn_toxicity, shared_subsequences, toxicity
from starweave.llm.vector_search import groups_to_search, top_products, usable
from tests.conftest import data_root


def held_out(spark, root, learn, score, label, threshold):
    """Precision and recall on labelled documents that the model was not learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = learn(documents, labels.where(~held_out))
    scores = (documents.join(labels.where(held_out), "doc_id")
              .select(score(F.col("text"), model).alias("score"), F.col(label).alias("label")).toPandas())
    assert scores["score"].between(0, 1).all()
    found, true = scores["score"] >= threshold, scores["label"] == 1
    return (found & true).sum() / found.sum(), (found & true).sum() / true.sum()


def test_quality_of_held_out_documents(spark, odd):
    precision, recall = held_out(spark, odd, learn_quality, quality, "quality", 0.3)
    assert precision > 0.9 and recall > 0.95


def test_toxicity_of_held_out_documents(spark):
    root = os.path.join(data_root(), "sf0.1")
    precision, recall = held_out(spark, root, learn_toxicity, toxicity, "toxic", 0.5)
    assert precision > 0.75 and recall > 0.85


@pytest.mark.parametrize(("learn", "score"), [(learn_quality, quality), (learn_toxicity, toxicity)])
def test_no_labels_and_odd_texts(spark, learn, score):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, "x" * 100_000), (None, "a b")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = learn(documents, labels)
    assert model is None
    assert len({r[0] for r in documents.select(score(F.col("text"), model)).collect()}) == 1


def test_rare_and_short_insults_are_learned(spark):
    rng = random.Random(8)

    def word(least: int, most: int) -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(least, most)))

    # Words and insults are made up for the test; an insult stands in a fortieth of the toxic texts.
    usual = [word(2, 9) for _ in range(1500)]
    insults = [word(6, 9) for _ in range(36)] + [word(3, 3) for _ in range(4)]
    usual = [w for w in usual if w not in insults]

    def text(i: int, toxic: bool) -> str:
        return " ".join(rng.choices(usual, k=40) + [insults[i % len(insults)]] * toxic)

    rows = [(i, text(i // 2, i % 2 == 1), i % 2) for i in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = spark.createDataFrame([(text(i, i < 80), i < 80) for i in range(400)], "text string, toxic boolean")
    found = new.select("toxic", (toxicity(F.col("text"), model) >= 0.5).alias("found")).collect()
    assert sum(r.found for r in found if r.toxic) >= 76
    assert sum(r.found for r in found if not r.toxic) <= 16


def test_subsequence_kernel_equals_brute_force():
    def kernel(s: str, t: str) -> float:
        return sum(0.6 ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1)
                   for i in itertools.combinations(range(len(s)), 3)
                   for j in itertools.combinations(range(len(t)), 3)
                   if [s[a] for a in i] == [t[b] for b in j])

    words = ["banana", "ban1ana", "cabana", "nab", "x"]
    found = shared_subsequences(words, words[:3], size=3, decay=0.6)
    assert np.allclose(found, [[kernel(s, t) for t in words[:3]] for s in words], atol=1e-5)


def test_gradients_of_the_attention_model():
    texts, labels = ["aa BB!! " * 400, "x", "Hello world. " * 90], np.array([0, 1, 1.0])
    weights = fit(texts * 2, [0, 1, 1] * 2)
    bags = encode_passages(texts)

    def loss() -> float:
        score = forward(weights, *bags)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slopes in gradients(weights, *bags, labels).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        kept = weights[name][at]
        weights[name][at] = kept + 1e-4
        above = loss()
        weights[name][at] = kept - 1e-4
        below = loss()
        weights[name][at] = kept
        assert slopes[at] == pytest.approx((above - below) / 2e-4, rel=1e-3, abs=1e-9)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("starweave.llm.vector_search.VECTOR_BLOCK", 400)
    monkeypatch.setattr("starweave.llm.vector_search.QUERY_BLOCK", 30)
    monkeypatch.setattr("starweave.llm.vector_search.GROUP_VECTORS", 150)
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-40, 40, (500, 6)), 3, axis=0)  # each three times, so scores tie
    vectors[:600] //= 10
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, [1] * 6, "x"), (9999, None, "x"),
                                                                  (10_000, [1, 2], "x")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, score string")
    found = {}
    for r in top_products(frame, F.expr("id % 20 = 0"), 7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert 10_000 not in found
    for query in range(0, len(vectors), 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:7]
        assert sorted(found.pop(query)) == [(k, i, scores[i]) for k, i in enumerate(order, 1)]
    assert not found


def test_fewer_candidates_than_asked_for(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in top_products(frame, F.col("id") == 1, 5).collect()] == [(1, 1, 2, 11)]
    assert top_products(frame, F.lit(False), 5).count() == 0
    assert top_products(frame.where("id > 2"), F.lit(True), 5).count() == 0


def test_rows_that_share_an_id_are_searched_on_their_own(spark):
    frame = spark.createDataFrame([(1, [1, 0]), (1, [0, 2]), (2, [3, 5])], "id long, vector array<long>")
    found = sorted(tuple(r) for r in top_products(frame, F.col("id") == 1, 5).collect())
    assert found == [(1, 1, 2, 3), (1, 1, 2, 10), (1, 2, 1, 0), (1, 2, 1, 0)]


def test_queries_go_only_to_groups_that_can_hold_a_better_vector(spark):
    """Groups of radius 5, of which the last is empty."""
    centers = {2: np.array([[100.0, 0], [0, 100], [-100, 0], [50, 50]])}
    radii = {2: np.array([5.0, 5, 5, -1])}
    queries = spark.createDataFrame([([10, 1], 0, 900.0), ([10, 1], 0, 100.0), ([1, 9], 1, float("-inf"))],
                                    "vector array<long>, own int, least double")
    found = queries.select(groups_to_search(*[F.col(c) for c in queries.columns], centers, radii).alias("g"))
    assert [r.g for r in found.collect()] == [[], [1], [0, 2]]


def test_usable_vectors(spark):
    frame = spark.createDataFrame(
        [(None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([1.0, 2.0],)],
        "v array<float>")
    assert [r.v for r in frame.where(usable(F.col("v"))).collect()] == [[1.0, 2.0]]


def test_samples_are_bounded_and_repeat(spark):
    documents = spark.range(2000).selectExpr("id % 100 AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(2000).selectExpr("id % 100 AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    texts, found = labelled_texts(documents, labels, "toxic", 10, 6)
    assert len(texts) == 20 and sum(found) == 10 and max(map(len, texts)) == 6
    assert (texts, found) == labelled_texts(documents.repartition(7), labels.repartition(3), "toxic", 10, 6)
