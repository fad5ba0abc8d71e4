"""Near-duplicate documents: exact Jaccard links between sets of word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.8. The join takes five steps:

1. Every text becomes a set size, a digest of its set, a sketch of set minima and a
   few short keys made of them. Documents with equal sets are represented by the
   smallest id.
2. Documents that share a key are compared by their sketches. Two documents at the
   threshold share no key with a chance of 5e-8, less above it, and their sketches
   tell them apart with a chance of 3e-10.
3. Documents with alike sketches form families. Texts that only have a template or a
   long quotation in common share keys, but end up in different families.
4. In a family, shingles are hashed into groups and each set becomes a point of
   group counts, held in a tree of bounding boxes. The sum of the smaller
   coordinates of two points, or of a point and a box, bounds the overlap from
   above; only pairs that pass the bound are compared exactly.
5. The links found give the components.

A family is searched outward from one document after another, so members of a
dense group of copies are linked by a tree of links and not by all their pairs. A
family too large for one task is dealt into blocks, and all pairs of blocks are
searched by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import append_columns, pieces
from pantry.llm.components import connected_components, with_groups
from pantry.llm.words import hash_ngrams, hash_words, mix, text_bytes
from pantry.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
KEYS, MINIMA = 32, 4
# Shingles held by one block of a family; families with more are searched block by block.
BLOCK_SHINGLES = 2_000_000
LEAF = 32
# Sets of similarity 0.8 agree in about 102 of their 128 minima, and in fewer than this many hardly ever.
ALIKE_MINIMA = 72
# Sketches compared by one task at a time; a key with more documents is searched block by block.
BLOCK_SKETCHES = 8192

_random = np.random.RandomState(7)
_FLIPS = _random.randint(0, 2**32, KEYS * MINIMA, np.uint64).astype(np.uint32)
_FACTORS = _random.randint(0, 2**31, KEYS * MINIMA, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    grams, at = hash_ngrams(hash_words(*text_bytes(column)), SHINGLE_WORDS)
    return [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]


def _signatures(column: pa.Array) -> list[pa.Array]:
    """Set size, two halves of the set's digest, the sketch and the keys of every text."""
    sets = shingle_sets(column)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    digests = np.zeros((2, len(sets)), np.uint64)
    keys = np.zeros((len(sets), KEYS), np.uint64)
    sketches = np.zeros((len(sets), KEYS * MINIMA), np.uint8)
    if len(full):
        grams = np.concatenate([sets[i] for i in full])
        at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for k, salt in enumerate((0x51ED270B, 0x2545F491)):
            digests[k, full] = np.add.reduceat(mix(grams ^ np.uint64(salt)), at)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        for k in range(KEYS):
            value = np.full(len(full), k + 1, np.uint64)
            for i in range(k * MINIMA, (k + 1) * MINIMA):
                lowest = np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], at)
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + lowest)
                sketches[full, i] = lowest & np.uint32(255)
            keys[full, k] = value
    # Sets of fewer than four shingles can only link to equal sets.
    rows = [k if n >= 4 else k[:0] for k, n in zip(keys.view(np.int64), sizes)]
    return [pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.array([r.tobytes() for r in sketches], pa.binary()),
            pa.array(rows, pa.list_(pa.int64()))]


def alike_roots(sketches: np.ndarray) -> np.ndarray:
    """For every row the first row that it is joined to by steps between alike sketches."""
    roots, waiting = np.arange(len(sketches)), np.ones(len(sketches), bool)
    for first in range(len(sketches)):
        if not waiting[first]:
            continue
        waiting[first] = False
        members = [first]
        for x in members:  # grows while it is read
            rows = np.flatnonzero(waiting)
            if not len(rows):
                return roots
            found = rows[(sketches[rows] == sketches[x]).sum(1) >= ALIKE_MINIMA]
            waiting[found], roots[found] = False, first
            members.extend(found.tolist())
    return roots


def _alike_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (node, root) of alike documents in a partition sorted by key and pair of blocks."""

    def joined(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        data = rows.column("sketch").combine_chunks().buffers()
        ids, at = rows.column("class_id").to_numpy(), np.concatenate([starts, [rows.num_rows]])
        offsets = np.frombuffer(data[1], np.int32)
        sketches = np.frombuffer(data[2], np.uint8)[offsets[0]:offsets[rows.num_rows]].reshape(rows.num_rows, -1)
        roots = np.repeat(starts, np.diff(at))
        near = (sketches == sketches[roots]).sum(1) >= ALIKE_MINIMA
        for group in np.flatnonzero(~np.logical_and.reduceat(near, starts)):
            a, b = at[group], at[group + 1]
            roots[a:b] = a + alike_roots(sketches[a:b])
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[roots[moved]])], ["node", "root"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch]).combine_chunks()
        group = np.stack([rows.column(c).to_numpy() for c in ("key", "low", "high")])
        starts = np.concatenate([[0], np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1])
        # The last group may go on in the next batch.
        if len(starts) > 1:
            yield joined(pa.Table.from_batches(rows.slice(0, starts[-1]).to_batches()), starts[:-1])
        held = rows.slice(starts[-1]).to_batches()
    if held:
        yield joined(pa.Table.from_batches(held), np.zeros(1, np.int64))


def _in_block_pairs(members: DataFrame, blocks: str) -> DataFrame:
    """Rows dealt into as many blocks as the column `blocks` says, once for every pair of blocks (`low`, `high`) that they are in."""
    dealt = (members.withColumn("block", F.pmod(F.xxhash64("class_id"), F.col(blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)))
             .where((F.col(blocks) == 1) | (F.col("block") != F.col("other"))))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def link_family(ids: list[int], sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (id, smallest id) that join the members of every component of one family."""
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    groups = 1 << int(np.clip(np.ceil(np.log2(np.median(sizes) / 2 + 1)), 4, 9))
    points = np.stack([np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups) for s in sets]).astype(np.int32)
    starts = np.arange(0, len(ids), LEAF)
    boxes, smallest = np.maximum.reduceat(points, starts), sizes[starts]
    waiting = np.ones(len(ids), bool)
    left = np.add.reduceat(waiting.astype(int), starts)
    share = percent / (100 + percent)
    links = []

    def visit(found: np.ndarray) -> None:
        waiting[found] = False
        np.subtract.at(left, found // LEAF, 1)

    for first in range(len(ids)):
        if not waiting[first]:
            continue
        members = [first]
        visit(np.array([first]))
        for x in members:  # grows while it is read
            near = np.flatnonzero(left)
            near = near[np.minimum(boxes[near], points[x]).sum(1) >= share * (sizes[x] + smallest[near]) - 1e-6]
            if not len(near):
                continue
            rows = (starts[near, None] + np.arange(LEAF)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[waiting[rows]]
            rows = rows[np.minimum(points[rows], points[x]).sum(1) >= share * (sizes[x] + sizes[rows]) - 1e-6]
            if not len(rows):
                continue
            other = np.concatenate([sets[i] for i in rows])
            place = np.minimum(np.searchsorted(sets[x], other), len(sets[x]) - 1)
            common = np.add.reduceat((sets[x][place] == other).astype(np.int64), np.concatenate([[0], np.cumsum(sizes[rows])[:-1]]))
            found = rows[100 * common >= percent * (sizes[x] + sizes[rows] - common)]
            visit(found)
            members.extend(found.tolist())
        root = min(ids[i] for i in members)
        links += [(ids[i], root) for i in members if ids[i] != root]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the families in a partition sorted by family and pair of blocks."""
    current, ids, sets = None, [], []

    def linked() -> Iterator[pa.RecordBatch]:
        if len(ids) > 1 and (links := link_family(ids, sets)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["node", "root"])

    for batch in batches:
        for part in pieces(batch, "text"):
            keys = zip(*(part.column(c).to_pylist() for c in ("family", "low", "high")))
            for key, doc, shingles in zip(keys, part.column("doc_id").to_pylist(), shingle_sets(part.column("text"))):
                if key != current:
                    yield from linked()
                    current, ids, sets = key, [], []
                if len(shingles):
                    ids.append(doc)
                    sets.append(shingles)
    yield from linked()


def alike_families(classes: DataFrame) -> DataFrame:
    """Columns node and component for documents with alike sketches; `classes` has class_id, sketch and keys."""
    keyed = with_groups(classes.select("class_id", F.explode("keys").alias("key")), "key", F.count("*").alias("sharers"))
    sharing = _in_block_pairs(keyed.where("sharers > 1").withColumn("blocks", F.ceil(F.col("sharers") / BLOCK_SKETCHES)), "blocks")
    compared = (sharing.select("key", "low", "high", F.col("class_id").alias("sharer"))
                .join(classes.select("class_id", "sketch"), F.col("sharer") == F.col("class_id"))
                .select("key", "low", "high", "class_id", "sketch")
                .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    return connected_components(compared.mapInArrow(_alike_batches, "node bigint, root bigint"), "node", "root")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A null, empty or blank text has no shingles and links with nothing. A text of
    fewer than five words counts as one shingle. Rows that repeat a doc_id are
    kept, and share its component unless their own text has another one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = append_columns(texts, "n_shingles bigint, digest bigint, digest_more bigint, sketch binary, keys array<bigint>",
                            _signatures, keep_text=False).checkpoint()
    same = ["n_shingles", "digest", "digest_more"]
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min(F.struct("doc_id", "sketch", "keys")).alias("first"))
               .select(*same, F.col("first.doc_id").alias("class_id"), "first.sketch", "first.keys")).checkpoint()
    families = alike_families(classes)
    members = families.join(classes.select("class_id", "n_shingles"), F.col("node") == F.col("class_id"))
    blocks = members.groupBy(F.col("component").alias("family")).agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = (_in_block_pairs(members.join(blocks, F.col("component") == F.col("family")), "blocks")
             .select("class_id", "family", "low", "high"))
    searched = (texts.join(dealt, F.col("doc_id") == F.col("class_id")).select("family", "low", "high", "doc_id", "text")
                .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high"))
    links = searched.mapInArrow(_link_batches, "node bigint, root bigint")
    linked = connected_components(links, "node", "root").select("node", "component")

    found = (classes.select(*same, "class_id").join(linked, F.col("class_id") == F.col("node"), "left")
             .select(*(F.col(c).alias(f"class_{c}") for c in same), F.coalesce("component", "class_id").alias("component")))
    matches = [F.col(c) == F.col(f"class_{c}") for c in same]
    return signed.join(found, matches, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
