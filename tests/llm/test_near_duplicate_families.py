"""Candidate families of near-duplicates, and components of graphs with hubs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pantry.llm import near_duplicates as join
from pantry.llm.components import connected_components


def classes(spark, texts):
    _, _, _, sketches, keys = join._signatures(pa.array(texts))
    rows = list(zip(range(len(texts)), map(bytearray, sketches.to_pylist()), keys.to_pylist()))
    return spark.createDataFrame(rows, "class_id long, sketch binary, keys array<long>")


def text(seed, words=100):
    return " ".join(f"w{n}" for n in random.Random(seed).choices(range(100_000), k=words))


@pytest.mark.parametrize("block", [8192, 40])
def test_a_shared_template_makes_no_family(spark, monkeypatch, block):
    """With small blocks, groups are searched by pairs of blocks."""
    monkeypatch.setattr(join, "BLOCK_SKETCHES", block)
    template = text(0)
    texts = [f"{template} {text(k)}" for k in range(1, 401)]
    copies = [f"{t} end{k}" for t in texts[:3] for k in range(60)]
    found = {r[0]: r[1] for r in join.alike_families(classes(spark, texts + copies)).collect()}
    assert found == {i: i for i in range(3)} | {400 + i: i // 60 for i in range(180)}


def test_groups_go_on_over_batches():
    rows = np.random.RandomState(1).randint(0, 256, (5, 128)).astype(np.uint8)[[0, 0, 1, 2, 1, 0, 3, 3, 4]]
    columns = {"key": [1] * 6 + [2] * 3, "low": [0] * 9, "high": [0] * 9, "class_id": list(range(9))}
    table = pa.table(columns | {"sketch": pa.array([r.tobytes() for r in rows], pa.binary())})
    for size in (1, 2, 4, 9):
        made = list(join._alike_batches(iter(table.to_batches(max_chunksize=size))))
        links = [tuple(r.values()) for b in made for r in b.to_pylist()]
        assert links == [(1, 0), (4, 2), (5, 0), (7, 6)]


def test_components_around_hubs(spark):
    """A hub with most edges, a long chain, a ring, and many pairs."""
    edges = [(5000, k) for k in range(3000)] + [(k, k + 1) for k in range(6000, 6040)] + [(7000, 7001), (7001, 7002), (7002, 7000), (9, 9)]
    edges += [(k, k + 1) for k in range(10_000, 14_000, 2)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    want = {k: 0 for k in [*range(3000), 5000]} | {k: 6000 for k in range(6000, 6041)} | {k: 7000 for k in range(7000, 7003)}
    assert found == want | {k: k - k % 2 for k in range(10_000, 14_000)}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
