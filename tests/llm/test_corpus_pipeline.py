"""Stages of the corpus pipeline on repeated and missing ids, with rows made up for the tests."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, keep_one_of_copies


def prose(seed: int, n: int = 80) -> str:
    return " ".join(f"word{random.Random(seed * 1000 + k).randrange(500)}" for k in range(n))


@pytest.fixture
def folder(spark, tmp_dir):
    spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def kept(stage, spark, rows, folder):
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    return sorted(((r["doc_id"], r["text"]) for r in left), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    rows = [(7, prose(1)), (7, prose(1)), (5, prose(2)), (3, prose(2)), (5, prose(3)), (None, prose(1)), (None, prose(4)), (None, prose(4)), (8, None)]
    expected = [(7, prose(1)), (3, prose(2)), (5, prose(3)), (None, prose(4)), (8, None)]
    assert kept(keep_one_of_copies, spark, rows, folder) == sorted(expected, key=str)


def test_only_rows_with_a_benchmark_item_go(spark, folder):
    leak = f"{prose(1)} {prose(99, 20)} {prose(2)}"
    rows = [(1, prose(3)), (1, leak), (None, leak), (None, prose(4)), (2, None)]
    assert kept(drop_benchmark_leaks, spark, rows, folder) == sorted([(1, prose(3)), (None, prose(4)), (2, None)], key=str)


def test_a_whole_run_over_odd_rows_with_clashing_columns(spark, tmp_path):
    """All stages in turn, over null, empty and repeated rows, columns named like the operators' own, and no rows at all."""
    good = ["The river runs past the old mill, and people walk there on Sunday mornings. " * 3 + f"Story number {i} ends well." for i in range(30)]
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(good)] + [(0, good[0], "own", "own", "own"), (None, None, "own", "own", "own"), (40, "", "own", "own", "own")]
    schema = "doc_id long, text string, quality_score string, row_key string, strict_spans string"
    for name, found in (("full", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(found, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, "Which colour has the sky on a clear day in the north? Blue and grey.")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for title, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.schema.names == schema.replace(",", "").split()[::2], title
            assert {tuple(r)[2:] for r in docs.collect()} <= {("own", "own", "own")}, title
        assert corpus_pipeline.run(spark, folder).count() == docs.count()
