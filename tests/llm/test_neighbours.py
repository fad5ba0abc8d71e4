"""Nearest neighbours where rows of the vector table are repeated."""

import numpy as np

from pantry.llm.neighbours import nearest_neighbours


def test_repeated_rows_take_one_place(spark):
    vectors = np.random.RandomState(8).randn(120, 6)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>").repartition(5)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    for q in range(0, 120, 20):
        order = [i for i in np.argsort(-(vectors @ vectors[q])).tolist() if i != q]
        assert got.pop(q) == list(enumerate(order[:10], 1))
    assert not got
