"""Find passages of benchmark items in training texts.

The items form an inverted index with BM25 weights, scaled so that an item scores
1 against itself. Items are kept in small blocks of alike ones, and the index
holds for every word its largest weight in each block. Every passage of every text
is a query: overlapping windows of 128 words, half a window apart. The sum of the
block maxima bounds the score of all items of a block, so blocks below the
threshold are skipped, and only items of the others are scored. This is the
pruning rule of block-max WAND, applied to all passages of a batch at once.
Each item above the threshold is then checked: enough of the word pairs of both
its question and its answer must occur near the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.llm.batches import pieces
from pantry.llm.words import Words, hash_words, mix, text_bytes

STEP_WORDS = 64
BLOCK_ITEMS = 8
# Items indexed and sent to the workers at a time; a larger benchmark is searched in several passes.
SHARD_ITEMS = 1000
THRESHOLD = 0.6
OVERLAP = 0.5
K1, B = 1.2, 0.75


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words, or the word itself where there is one only."""
    return hashes if len(hashes) < 2 else mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _item_parts(texts: pa.Array, answers: pa.Array | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Words of the question and the answer of every item; without `answers`, the last quarter of a text is its answer."""
    words = hash_words(*text_bytes(texts), alphanumeric=True)
    asked = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    if answers is None:
        cuts = [len(w) - len(w) // 4 for w in asked]
        return [(w[:c], w[c:]) for w, c in zip(asked, cuts)]
    told = hash_words(*text_bytes(answers), alphanumeric=True)
    return [(w, told.hashes[a:b]) for w, a, b in zip(asked, told.first[:-1], told.first[1:])]


def _stretches(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, np.ndarray]]:
    """Long items are indexed in stretches that always fit into one window: (item, words)."""
    return [(i, both[at:at + STEP_WORDS]) for i, part in enumerate(parts)
            for both in [np.concatenate(part)] for at in range(0, len(both), STEP_WORDS)
            if at == 0 or len(both) - at >= STEP_WORDS // 4]


@dataclass
class WordCounts:
    """How many stretches of the whole benchmark hold each word, how many there are, and their mean length."""

    words: np.ndarray
    frequency: np.ndarray
    stretches: int
    length: float


def count_words(items: DataFrame) -> WordCounts:
    """Word counts over all `items`, which have a text and may have an answer."""
    answered = "answer" in items.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [w for _, w in _stretches(_item_parts(batch.column("text"), batch.column("answer") if answered else None))]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, held)]), return_counts=True)
            # The row without a word has the number of stretches and their total length.
            yield pa.RecordBatch.from_arrays([pa.array([*words.view(np.int64).tolist(), None], pa.int64()), pa.array([*n.tolist(), len(held)], pa.int64()),
                                              pa.array([*[0] * len(words), sum(map(len, held))], pa.int64())], ["word", "n", "length"])

    sums = items.mapInArrow(count, "word bigint, n bigint, length bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("length").alias("length")).toArrow()
    whole, rows = sums.filter(pc.is_null(sums["word"])).to_pylist()[0], sums.filter(pc.is_valid(sums["word"]))
    words = rows["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    return WordCounts(words[order], rows["n"].to_numpy()[order], whole["n"], whole["length"] / max(whole["n"], 1))


class BenchmarkIndex:
    """The weights of one shard of items, by word and block."""

    def __init__(self, texts: pa.Array, answers: pa.Array | None, counts: WordCounts):
        """`counts` are those of all shards, so that a score does not depend on the other items of the shard."""
        self.parts = _item_parts(texts, answers)
        stretches = _stretches(self.parts)
        self.items = np.array([i for i, _ in stretches], np.int64)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in stretches)]))
        count = np.zeros((len(stretches), len(self.vocabulary)))
        for row, (_, w) in zip(count, stretches):
            np.add.at(row, np.searchsorted(self.vocabulary, w), 1)
        if len(stretches):
            frequency, length = counts.frequency[np.searchsorted(counts.words, self.vocabulary)], count.sum(1)
            rarity = np.log(1 + (counts.stretches - frequency + 0.5) / (frequency + 0.5))
            count *= rarity * (K1 + 1) / (count + K1 * (1 - B + B * length / counts.length)[:, None])
            count /= count.sum(1)[:, None]
        self._order(count)

    def _order(self, weights: np.ndarray) -> None:
        """Put alike items side by side, and keep weights by word: of each item, and the maxima of each block."""
        rows = len(weights)
        if rows:
            present = (weights > 0).astype(np.float32)
            alike = present @ present.T
            order, free = [0], np.ones(rows, bool)
            free[0] = False
            while len(order) < rows:
                order.append(int(np.argmax(np.where(free, alike[order[-1]], -1))))
                free[order[-1]] = False
            weights, self.items = weights[order], self.items[order]
        blocks = -(-rows // BLOCK_ITEMS)
        padded = np.zeros((blocks * BLOCK_ITEMS, len(self.vocabulary)), np.float32)
        padded[:rows] = weights
        self.weights = np.ascontiguousarray(padded.reshape(blocks, BLOCK_ITEMS, -1).transpose(2, 0, 1))
        self.maxima = self.weights.max(2) if blocks else np.zeros((len(self.vocabulary), 0), np.float32)

    def search(self, words: Words, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word of the window, item, score) of every item stretch above the threshold."""
        size = len(self.vocabulary)
        if not size or not len(words.hashes):
            return
        found = np.minimum(np.searchsorted(self.vocabulary, words.hashes), size - 1)
        known = np.flatnonzero(self.vocabulary[found] == words.hashes)
        count = np.diff(words.first)
        steps = np.concatenate([[0], np.cumsum(count // STEP_WORDS + 2)])  # the last step of a text stays empty
        text = np.repeat(np.arange(len(count)), count)[known]
        keys = (steps[text] + (known - words.first[text]) // STEP_WORDS) * size + found[known]
        keys = np.sort(keys.astype(np.int32) if steps[-1] * size < 2**31 else keys)
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        if not len(keys):
            return
        step, word = np.divmod(keys, size)
        first = np.searchsorted(step, np.arange(steps[-1] + 1))
        filled = np.flatnonzero(np.diff(first))
        sums = np.zeros((steps[-1], self.maxima.shape[1]), np.float32)
        sums[filled] = np.add.reduceat(self.maxima[word], first[filled])
        windows, blocks = np.nonzero(sums[:-1] + sums[1:] >= threshold)
        for at in range(0, len(windows), 4096):
            w, b = windows[at:at + 4096], blocks[at:at + 4096]
            lengths = first[w + 2] - first[w]
            pair = np.repeat(np.arange(len(w)), lengths)
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + first[w][pair]
            own = np.unique(pair * size + word[place])
            pair, term = np.divmod(own, size)
            scores = np.add.reduceat(self.weights[term, b[pair]], np.searchsorted(pair, np.arange(len(w))))
            for k, i in zip(*np.nonzero(scores >= threshold)):
                t = int(np.searchsorted(steps, w[k], "right")) - 1
                yield t, int(w[k] - steps[t]) * STEP_WORDS, int(self.items[b[k] * BLOCK_ITEMS + i]), float(scores[k, i])

    def overlaps(self, near: np.ndarray, item: int) -> tuple[float, float]:
        """Shares of the word pairs of the item's question and answer among the words `near` a passage.

        A part of one word has no pairs, so the word itself is looked for.
        """
        there = _pairs(near)
        shares = [float(np.isin(_pairs(part), near if len(part) == 1 else there).mean()) if len(part) else 1.0 for part in self.parts[item]]
        return shares[0], shares[1]


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Rows doc_id, item_id, score, question_overlap, answer_overlap: one for each item found in a text.

    `items` has item_id and text, and may have an `answer`. Null and empty texts and items match nothing.
    A text that holds an item several times gives one row, with the best score.
    """
    columns = ["item_id", "text"] + ["answer"] * ("answer" in items.columns)
    present = items.select(*columns).where("text is not null").distinct()
    shards = -(-present.count() // SHARD_ITEMS)
    numbered = present.withColumn("shard", F.pmod(F.xxhash64(*columns), F.lit(max(shards, 1))))
    schema = T.StructType([documents.schema["doc_id"], items.schema["item_id"]]).add(
        "score", "double").add("question_overlap", "double").add("answer_overlap", "double")

    def searched(shard: int) -> DataFrame:
        held = numbered.where(F.col("shard") == shard).toArrow().combine_chunks()
        texts, answers = held.column("text").combine_chunks(), held.column("answer").combine_chunks() if "answer" in columns else None
        index, ids = BenchmarkIndex(texts, answers, counts), held.column("item_id").combine_chunks()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch, "text"):
                    words = hash_words(*text_bytes(part.column("text")), alphanumeric=True)
                    best: dict[tuple[int, int], tuple[float, float, float]] = {}
                    for text, at, item, score in index.search(words, threshold):
                        reach = sum(map(len, index.parts[item]))
                        start = words.first[text]
                        near = words.hashes[start + max(0, at - reach):min(start + at + 2 * STEP_WORDS + reach, words.first[text + 1])]
                        shares = index.overlaps(near, item)
                        if min(shares) >= overlap:
                            best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *shares))
                    if best:
                        rows, own = zip(*best)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(rows, pa.int64())), ids.take(pa.array(own, pa.int64())),
                             *(pa.array(c, pa.float64()) for c in zip(*best.values()))], schema.names)

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    if not shards:
        return documents.sparkSession.createDataFrame([], schema)
    counts = count_words(present)
    return reduce(DataFrame.union, map(searched, range(shards)))
