"""Exact top-k search by inner product over an impact-ordered index of whole-number vectors.

Learned sparse vectors and rounded embeddings hold an impact for each place. The
index keeps, for every place, postings of the vectors with an impact there, cut into
segments of like impact (one per power of two). A search takes the segments score at
a time, largest impacts first, and adds them to the sums of many queries at once.
What the segments still to come can add to a sum is bounded by the length of the
vector's remaining part. The search stops once that bound proves that only a few
vectors can still enter a query's best, and scores those few exactly. Where the
segments of one impact fill much of the index, as for embeddings, they are kept as a
matrix, so that one product adds them all.

Vectors are dealt by id over index blocks. Every block answers all queries, which
stream through it, and the answers of the blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors whose sums are held at a time, and queries searched together.
SHARD, TILE = 4096, 256
# The number of index blocks grows with the square root of the number of vectors, and so does their size, up to MOST.
LEAST, MOST = 1024, 200_000
# A search stops when at most this share of the vectors can still enter.
FEW = 1 / 16
# Segments of one impact that fill more than this share of all places are added as a matrix.
DENSE = 1 / 64


class Shard:
    """Postings of up to `SHARD` vectors with ascending ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norm = math.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0))
        rows, places = np.nonzero(vectors)
        values = vectors[rows, places]
        impacts = np.frexp(np.abs(values).astype(float))[1]
        order = np.lexsort((places, -impacts))
        self.rows, self.values = rows[order].astype(np.uint16), values[order].astype(np.float32 if self.norm < 2 ** 23 else np.float64)
        places, impacts = places[order], impacts[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 0) | (np.diff(impacts) != 0)])[:len(places)])
        rest = (vectors.astype(float) ** 2).sum(1)
        # By falling impact: the segments as (place, start, end) or their matrix, and the lengths of what the vectors hold below them.
        self.levels: list[tuple[list[tuple[int, int, int]] | np.ndarray, np.ndarray]] = []
        for impact in np.unique(impacts)[::-1]:
            here = np.flatnonzero(impacts[starts] == impact)
            segments = [(int(places[starts[i]]), int(starts[i]), int(starts[i + 1]) if i + 1 < len(starts) else len(places)) for i in here]
            span = slice(segments[0][1], segments[-1][2])
            rest = rest - np.bincount(self.rows[span], self.values[span].astype(float) ** 2, len(ids))
            if span.stop - span.start > DENSE * vectors.size:
                matrix = np.zeros(vectors.shape, self.values.dtype)
                matrix[self.rows[span], places[span]] = self.values[span]
                segments = matrix
            self.levels.append((segments, np.sqrt(np.maximum(rest, 0))))
        if not self.levels:
            self.levels.append(([], np.zeros(len(ids))))


class Tile:
    """Queries searched together, with the best found so far: places in the tile, ids and scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A later vector enters with a score above this; at an equal score its larger id loses.
        self.bar = np.full(len(ids), -np.inf)

    def search(self, shard: Shard) -> None:
        largest = shard.norm * self.norms.max()
        if largest >= 2 ** 52:
            raise ValueError("impacts are too large for exact scores")
        kind = np.float32 if largest < 2 ** 23 else np.float64  # either holds all sums exactly
        weights = np.ascontiguousarray(self.vectors.T, kind)
        sums = np.zeros((len(shard.ids), len(self.ids)), kind)
        own = np.minimum(np.searchsorted(shard.ids, self.ids), len(shard.ids) - 1)
        asks = np.flatnonzero(shard.ids[own] == self.ids)
        own = own[asks], asks
        bounded = np.isfinite(self.bar).all()
        for number, (segments, rest) in enumerate(shard.levels, 1):
            if isinstance(segments, np.ndarray):
                sums += segments @ weights
            else:
                for place, start, end in segments:
                    sums[shard.rows[start:end]] += shard.values[start:end, None] * weights[place]
            if number == len(shard.levels):
                sums[own] = -np.inf
                possible = sums > self.bar
                if len(shard.ids) > self.k:
                    possible &= sums >= np.partition(sums, -self.k, axis=0)[-self.k]
            elif bounded:
                possible = sums + (rest[:, None] * (self.norms * (1 + 1e-6)) + 1) > self.bar
                possible[own] = False
                if np.count_nonzero(possible) <= FEW * possible.size:
                    break
        self._keep(shard, *np.nonzero(possible))

    def _keep(self, shard: Shard, rows: np.ndarray, asks: np.ndarray) -> None:
        """Score pairs of a vector and a query exactly, and merge them into the best."""
        scores = np.concatenate([np.einsum("ij,ij->i", shard.vectors[rows[at:at + 65536]], self.vectors[asks[at:at + 65536]])
                                 for at in range(0, len(rows), 65536)] or [np.zeros(0, np.int64)])
        enters = scores > self.bar[asks]
        asks, ids, scores = (np.concatenate([old, new[enters]]) for old, new in zip(self.found, (asks, shard.ids[rows], scores)))
        order = np.lexsort((ids, -scores, asks))
        asks = asks[order]
        rank = np.arange(len(asks)) - np.searchsorted(asks, asks)
        order, asks, rank = order[rank < self.k], asks[rank < self.k], rank[rank < self.k]
        self.found = asks, ids[order], scores[order]
        self.bar[asks[rank == self.k - 1]] = self.found[2][rank == self.k - 1]


def index_block(ids: np.ndarray, vectors: np.ndarray) -> list[Shard]:
    """Shards over all vectors by ascending id; of several vectors of one id the smallest in array order counts."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    else:
        order = np.argsort(ids)
    return [Shard(ids[order[at:at + SHARD]], vectors[order[at:at + SHARD]]) for at in range(0, len(order), SHARD)]


def search_block(shards: list[Shard], ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(ids), TILE):
        tile = Tile(ids[at:at + TILE], vectors[at:at + TILE], k)
        for shard in shards:
            tile.search(shard)
        asks, found, scores = tile.found
        yield pa.RecordBatch.from_arrays([pa.array(tile.ids[asks]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rows query_id, rank from 1, vec_id and score: the k largest inner products of each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding, an array of whole numbers of one length.
    A query's own vec_id is no result of it; with fewer than k other vectors all are
    returned. Null ids and vectors that are null, empty or hold nulls take no part.
    Where an id is repeated in a table, its smallest vector in array order counts.
    Other columns are ignored. Lengths of a vector and a query may multiply to 2**52.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull())
    rows = lambda table: table.where(usable).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<bigint>"))
    count = vectors.count()
    blocks = max(1, math.ceil(math.sqrt(count / LEAST)), math.ceil(count / MOST))
    stored = rows(vectors).select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = rows(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding")
    dealt = stored.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, gathered, shards = None, [], None
        for batch in batches:
            numbers, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            ids = batch.column("vec_id").to_numpy()
            whole = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(ids)]):
                if numbers[start] != block:
                    block, gathered, shards = numbers[start], [], None
                if not asks[start]:
                    gathered.append((ids[start:end], whole[start:end].astype(np.int32 if np.abs(whole[start:end]).max() < 2 ** 26 else np.int64)))
                elif gathered:
                    if shards is None:
                        shards = index_block(*(np.concatenate(part) for part in zip(*gathered)))
                        gathered = gathered[:1]
                    yield from search_block(shards, ids[start:end], whole[start:end], k)

    found = dealt.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
