"""Text quality scores from an additive model of simple text measures.

The model is a sum of lookup tables: one per measure and one for each of a few
pairs of measures. Tables are learned by cyclic boosting: each round visits every
measure in turn, fits a shallow tree to what is still unexplained along that
measure alone, and adds its steps to the table. Scoring finds the bin of every
measure and adds table entries, for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import about, append_columns
from pantry.llm.words import hash_ngrams, hash_words, text_bytes

FEATURES = ("log_bytes", "upper", "digit", "symbol", "exclamation", "bar", "punctuation", "space", "line_feed",
            "non_ascii", "word_bytes", "distinct_words", "top_word", "repeated_word", "distinct_triples")


def _byte_classes() -> np.ndarray:
    """For each byte value, which of the counted classes it belongs to."""
    table = np.zeros((256, 10))
    groups = (range(65, 91), range(48, 58), b"#$%&*@^~<>\\+=_{}[]", b"!", b"|", b".,;:?'\"()-", b" \t\r\f\v", b"\n",
              range(128, 256), range(97, 123))
    for k, members in enumerate(groups):
        table[list(members), k] = 1
    return table


_CLASSES = _byte_classes()


def text_features(column: pa.Array) -> np.ndarray:
    """One row of `FEATURES` per text, all zero for a text without bytes."""
    data, offsets = text_bytes(column)
    words = hash_words(data, offsets)
    triples, at = hash_ngrams(words, 3)
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    for i in np.flatnonzero(np.diff(offsets)):
        count = np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256) @ _CLASSES
        size = offsets[i + 1] - offsets[i]
        letters = count[0] + count[9] + count[8] / 2
        out[i, 0] = np.log1p(size)
        out[i, 1] = count[0] / max(letters, 1)
        out[i, 2:10] = count[1:9] / size
        h = words.hashes[words.first[i]:words.first[i + 1]]
        if len(h):
            _, seen = np.unique(h, return_counts=True)
            grams = triples[at[i]:at[i + 1]]
            out[i, 10:] = ((words.end[words.first[i]:words.first[i + 1]] - words.start[words.first[i]:words.first[i + 1]]).mean(),
                           len(seen) / len(h), seen.max() / len(h),
                           (h[1:] == h[:-1]).mean() if len(h) > 1 else 0, len(np.unique(grams)) / len(grams))
    return out


@dataclass
class AdditiveModel:
    """Lookup tables per measure and per pair of measures; scores are probabilities."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _steps(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """The values of a shallow tree along one binned measure: greedy splits into `leaves` runs of bins."""
    gains = lambda g, h: g * g / (h + ridge)
    cuts = [0, len(gradient)]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                m = np.arange(a + 1, b)
                gain = gains(g[m] - g[a], h[m] - h[a]) + gains(g[b] - g[m], h[b] - h[m]) - gains(g[b] - g[a], h[b] - h[a])
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], int(m[k]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quadrants: its gain and the value of every cell."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1],
                       s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    gain = sum(a * a / (b + ridge) for a, b in zip(parts(g), parts(h)))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = [a[i, j] / (b[i, j] + ridge) for a, b in zip(parts(g), parts(h))]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, pairs: int = 6,
                 rate: float = 0.1, leaves: int = 3, ridge: float = 1.0) -> AdditiveModel:
    """Fit the tables to labels y (0 or 1). Without both labels the model is the constant share, or 0.5 without rows."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.edges = [_edges(column, 64) for column in x.T]
    model.coarse = [_edges(column, 8) for column in x.T]
    fine = [np.searchsorted(e, column, "right") for e, column in zip(model.edges, x.T)]
    rough = [np.searchsorted(e, column, "right") for e, column in zip(model.coarse, x.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)
    for _ in range(rounds):
        for k, (at, table) in enumerate(zip(fine, model.tables)):
            p = 1 / (1 + np.exp(-total))
            step = rate * _steps(np.bincount(at, y - p, len(table)), np.bincount(at, p * (1 - p), len(table)), leaves, ridge)
            table += step
            total += step[at]

    def grid(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        cell = rough[a] * shape[1] + rough[b]
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return *_quadrants(*sums, ridge), cell

    found = sorted(((grid(a, b)[0], a, b) for a in range(x.shape[1]) for b in range(a)), reverse=True)[:pairs]
    model.pairs = [(a, b, np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1))) for _, a, b in found]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            _, values, cell = grid(a, b)
            table += rate * values
            total += rate * values.ravel()[cell]
    return model


def bucket(key: str, parts: int):
    """Stable part of a row, from the checksum of its key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from labelled documents outside the held-out fifth.

    About `max_rows` labels are used, drawn at random, so that the fit takes a fixed
    time on one machine whatever the size of the corpus.
    """
    usable = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (bucket("doc_id", 5) != 0))
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label")))
    chosen = about(usable, max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    measured = append_columns(rows.select("doc_id", "label", "text"), "measures array<double>",
                              lambda column: [pa.array(list(text_features(column)), pa.list_(pa.float64()))],
                              keep_text=False)
    got = measured.select("doc_id", "label", "measures").orderBy("doc_id", "label").toArrow()
    x = np.array(got.column("measures").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, got.column("label").to_numpy().astype(float))


def score_quality(documents: DataFrame, model: AdditiveModel, keep_text: bool = True) -> DataFrame:
    """documents with `quality_score`, the probability of good quality; null and empty texts get a score too."""
    return append_columns(documents, "quality_score double",
                          lambda column: [pa.array(model.score(text_features(column)))], keep_text=keep_text)
