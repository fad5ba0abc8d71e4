"""Exact nearest neighbours by inner product, from products of integer matrix blocks.

Vectors are packed into blocks. A task holds one block of queries and takes the
blocks of candidates one after another. Components are rounded to 8-bit integers
with one scale per vector, so a product of two blocks gives approximate scores at
once, and the rounding errors bound how far each can be off. Only candidates that
may still enter a query's current best are scored again in double precision and
merged into its list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every block of queries meets all candidates, so large blocks keep the shuffled copies of candidates few.
QUERY_BLOCK, CANDIDATE_BLOCK = 8000, 4096
# Queries multiplied at a time, which bounds the product of two blocks.
TILE = 512
# For each block of queries the candidate blocks are dealt over this many tasks, or as many as the square root of their number.
SLICES = 8


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components held as floats, their scales, and the lengths of the vectors and of what rounding left out."""
    scale = np.abs(vectors).max(1) / 127
    short = np.rint(vectors / scale[:, None])
    return short.astype(np.float32), scale, np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors - short * scale[:, None], axis=1)


class Best:
    """The k best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.short, self.scale, self.norm, self.error = _rounded(vectors)
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rounded = _rounded(vectors)
        for at in range(0, len(self.ids), TILE):
            self._add_tile(slice(at, at + TILE), ids, vectors, *rounded)

    def _add_tile(self, tile: slice, ids: np.ndarray, vectors: np.ndarray, short: np.ndarray, scale: np.ndarray,
                  norm: np.ndarray, error: np.ndarray) -> None:
        near = np.zeros((len(self.ids[tile]), len(ids)))
        for at in range(0, self.short.shape[1], 1024):  # sums of 1024 products of 8-bit numbers are exact in a float
            near += self.short[tile, at:at + 1024] @ short[:, at:at + 1024].T
        near *= self.scale[tile, None] * scale
        # Only one row of each id counts towards the k best.
        first = np.zeros(len(ids), bool)
        first[np.unique(ids, return_index=True)[1]] = True
        own_error, own_norm = self.error[tile, None], self.norm[tile, None]
        slack = (own_error * norm + own_norm * error + own_error * error) * (1 + 1e-9) + 1e-12
        for row, q in enumerate(range(*tile.indices(len(self.ids)))):
            other = ids != self.ids[q]
            high, low = near[row] + slack[row], np.where(other & first, near[row] - slack[row], -np.inf)
            bar = self.least[q]
            if len(ids) > self.k:
                bar = max(bar, np.partition(low, -self.k)[-self.k])
            rows = np.flatnonzero((high >= bar) & other)
            if not len(rows):
                continue
            scores = (vectors[rows] * self.vectors[q]).sum(1)
            all_ids, all_scores = np.concatenate([self.found[q][0], ids[rows]]), np.concatenate([self.found[q][1], scores])
            order = np.lexsort((all_ids, -all_scores))
            order = order[np.sort(np.unique(all_ids[order], return_index=True)[1])][:self.k]
            self.found[q] = all_ids[order], all_scores[order]
            if len(order) == self.k:
                self.least[q] = all_scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, sizes)), pa.array(np.concatenate([i for i, _ in self.found])),
             pa.array(np.concatenate([s for _, s in self.found]))], ["query_id", "vec_id", "score"])


def _component(vectors: DataFrame) -> type:
    """The number type that holds the components of `vectors` without loss."""
    return np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of up to `size` vectors each: ids and components as bytes."""
    kind = _component(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(kind)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([flat.tobytes()])], [f"{name}_ids", f"{name}_vectors"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, f"{name}_ids binary, {name}_vectors binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rows query_id, rank from 1, vec_id and score: the k largest inner products of each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding, of one dimension. A query's own vec_id
    is no neighbour of it. Null ids, and vectors that are null, empty, zero or hold
    null or non-finite components, take no part. An id repeated in `vectors` is one
    neighbour, with the largest score of its rows; an id repeated in `queries` is one
    query, with the smallest of its vectors in array order.
    """
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    slices = max(SLICES, math.ceil(math.sqrt(vectors.count() / CANDIDATE_BLOCK)))
    blocks = (_packed(vectors.where(usable), CANDIDATE_BLOCK, "candidate")
              .withColumn("slice", F.pmod(F.xxhash64("candidate_ids"), F.lit(slices))))
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Partitions come out a little uneven, so a block may hold somewhat more.
    asked = (_packed(asked.repartition(-(-asked.count() // QUERY_BLOCK) or 1), QUERY_BLOCK * 5 // 4, "query")
             .withColumn("query_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    paired = (asked.join(blocks, F.col("query_slice") == F.col("slice"))
              .withColumn("task", F.xxhash64("query_ids", "slice")).repartition("task").sortWithinPartitions("task"))

    query_kind, candidate_kind = _component(queries), _component(vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                matrix = lambda name, kind, rows: value(name, kind).reshape(rows, -1).astype(np.float64)
                if batch.column("task")[i].as_py() != task:
                    if best:
                        yield best.rows()
                    task, ids = batch.column("task")[i].as_py(), value("query_ids", np.int64)
                    best = Best(ids, matrix("query_vectors", query_kind, len(ids)), k)
                ids = value("candidate_ids", np.int64)
                best.add(ids, matrix("candidate_vectors", candidate_kind, len(ids)))
        if best:
            yield best.rows()

    found = paired.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    # Rows of one id may have been searched by different tasks.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "one.vec_id", "one.score"))
