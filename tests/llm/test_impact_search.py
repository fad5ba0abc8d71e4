"""Top scores of whole-number vectors against a search of every pair."""

import numpy as np
import pytest

from pantry.llm import impact_search
from pantry.llm.impact_search import top_scores

SCHEMA = "vec_id long, embedding array<long>, score string"


def table(spark, vectors):
    """Extra column `score` clashes with one of the result."""
    return spark.createDataFrame([(i, v, "own") for i, v in vectors], SCHEMA)


def searched(df):
    assert df.columns == ["query_id", "rank", "vec_id", "score"]
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return out


def every_pair(vectors, queries, k):
    best = lambda v, own: sorted((-int(np.dot(v, w)), i) for i, w in vectors.items() if i != own)[:k]
    return {q: [(n, i, -s) for n, (s, i) in enumerate(best(v, q), 1)] for q, v in queries.items()}


@pytest.mark.parametrize("filled", [1.0, 0.05])
def test_equals_every_pair(spark, monkeypatch, filled):
    """Dense and sparse vectors, several blocks and shards, and many ties."""
    monkeypatch.setattr(impact_search, "LEAST", 60)
    monkeypatch.setattr(impact_search, "SHARD", 50)
    rng = np.random.RandomState(4)
    x = rng.randint(-40, 41, (700, 24)) * (rng.rand(700, 24) < filled)
    x[300:420] = x[300]  # a very common vector
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    queries = {i: v for i, v in vectors.items() if i % 20 == 0}
    got = searched(top_scores(table(spark, vectors.items()), table(spark, queries.items()), k=7))
    assert got == every_pair(vectors, queries, 7)


def test_odd_rows(spark):
    """Nulls and empty vectors take no part; a repeated id counts once, by its smallest vector."""
    vectors = [(1, [1, 2]), (1, [1, 2]), (2, [3, 0]), (2, [0, 9]), (3, None), (4, []), (5, [None, 1]), (None, [1, 1]), (6, [0, 0]), (7, [-1, -1])]
    rows = table(spark, vectors)
    got = searched(top_scores(rows, rows, k=20))
    assert got == every_pair({1: [1, 2], 2: [0, 9], 6: [0, 0], 7: [-1, -1]}, {1: [1, 2], 2: [0, 9], 6: [0, 0], 7: [-1, -1]}, 20)


def test_large_impacts(spark):
    vectors = {1: [2 ** 24 + 1, 1], 2: [2 ** 24, 3], 3: [1, 1]}
    rows = table(spark, vectors.items())
    assert searched(top_scores(rows, rows, k=2)) == every_pair(vectors, vectors, 2)


def test_empty_tables(spark):
    none, one = table(spark, []), table(spark, [(1, [1])])
    assert not top_scores(none, none).collect() and not top_scores(one, none).collect() and not top_scores(none, one).collect()
