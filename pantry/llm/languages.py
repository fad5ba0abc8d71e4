"""Languages of texts, as a mixture estimated word by word.

For every language, counts of three-byte groups over all training texts give the
likelihood of each word. A text is a mixture: expectation-maximisation shares its
words among the languages and re-estimates their proportions in turn. Starting
from all languages, the weakest is dropped until two are left. Of these sets and the
best single language, the one with the largest likelihood, less a penalty for each
language, counts. The language with the largest share is the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import append_columns, pieces
from pantry.llm.words import hash_words, text_bytes

GROUPS = 1 << 16
ROUNDS = 6
UNKNOWN = "und"

_lower = np.arange(256, dtype=np.uint32)
_lower[65:91] += 32
_letter = np.zeros(256, bool)
_letter[65:91] = _letter[97:123] = True


def _groups(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 16-bit code for the three bytes that end at each place, with A-Z lower-cased and all white space alike.

    Every text counts as if white space came before it, whatever text precedes it in the batch.
    """
    low = _lower[data]
    low[low < 33] = 32
    last = np.concatenate([[np.uint32(32)], low])[:-1]
    last[offsets[offsets < len(data)]] = 32
    second = np.concatenate([[np.uint32(32)], last])[:-1]
    second[offsets[offsets < len(data)]] = 32
    code = (second * np.uint32(65599) + last) * np.uint32(65599) + low
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _mix(likelihood: np.ndarray, n: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the languages in `mask`, for texts of n words each.

    Returns the proportions and the log-likelihood less a penalty for each language.
    """
    starts, part = np.concatenate([[0], np.cumsum(n)[:-1]]).astype(np.int64), (mask / mask.sum(0)).astype(np.float32)
    for _ in range(ROUNDS if len(n) else 0):
        total = np.full(likelihood.shape[1], 1e-30, np.float32)
        for one, share in zip(likelihood, part):
            total += one * np.repeat(share, n)
        turned = 1 / total
        part = part * np.stack([np.add.reduceat(one * turned, starts) for one in likelihood]) / n.astype(np.float32)
    if not len(n):
        return part, np.zeros(0)
    return part / part.sum(0), np.add.reduceat(np.log(total), starts, dtype=np.float64) - 0.5 * np.log(n + 1) * mask.sum(0)


@dataclass
class LanguageModel:
    """Log-likelihood of each group of bytes, by language."""

    languages: list[str]
    weights: np.ndarray

    def mixtures(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the languages in every text, and whether it has a letter at all."""
        data, offsets = text_bytes(column)
        words = hash_words(data, offsets, alphanumeric=True)
        count, many = np.diff(words.first), len(self.languages)
        shares = np.zeros((len(count), many))
        lettered = np.array([bool(_letter[data[a:b]].any()) for a, b in zip(offsets[:-1], offsets[1:])], bool)
        for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[i] = any(c.isalpha() for c in column[int(i)].as_py())
        full = np.flatnonzero((count > 0) & lettered)
        if not many or not len(full):
            return shares, lettered
        codes = _groups(data, offsets)
        own = np.zeros(len(count), bool)
        own[full] = True
        kept = np.repeat(own, count)
        start, end = words.start[kept], words.end[kept]
        likelihood = np.empty((many, len(start)), np.float32)
        for k in range(many):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[k][codes], dtype=np.float64)])
            likelihood[k] = sums[end] - sums[start]
        best = likelihood.max(0)
        likelihood -= best
        n = count[full]
        # One language alone needs no estimate.
        alone = np.add.reduceat(likelihood, np.concatenate([[0], np.cumsum(n)[:-1]]), axis=1, dtype=np.float64) - 0.5 * np.log(n + 1)
        part = (np.arange(many)[:, None] == alone.argmax(0)).astype(float)
        likelihood = np.exp(likelihood)
        mask = np.ones((many, len(full)))
        mixed, value = _mix(likelihood, n, mask)
        left = mixed
        for _ in range(many - 2):
            mask[np.where(mask > 0, left, 2).argmin(0), np.arange(len(full))] = 0
            left, worth = _mix(likelihood, n, mask)
            better = worth >= value
            mixed, value = np.where(better, left, mixed), np.where(better, worth, value)
        part = np.where(value > alone.max(0), mixed, part)
        shares[full] = part.T
        return shares, lettered


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from text and lang of all rows of `documents`; rows without either are passed over."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                codes = _groups(data, offsets)
                names = part.column("lang").to_pylist()
                for name in set(names):
                    rows = np.repeat(np.array([n == name for n in names]), np.diff(offsets))
                    sums[name] = sums.get(name, 0) + np.bincount(codes[rows], minlength=GROUPS)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                                             ["lang", "code", "n"])

    counts = (documents.select("lang", "text").where("lang is not null and text is not null")
              .mapInArrow(count, "lang string, code int, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))).toArrow()
    names, codes, n = (counts.column(c).to_pylist() if c == "lang" else counts.column(c).to_numpy() for c in ("lang", "code", "n"))
    languages = sorted(set(names))
    table = np.full((len(languages), GROUPS), 0.5)
    table[np.searchsorted(np.array(languages, object), np.array(names, object)) if names else np.zeros(0, int), codes] += n
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def predict_languages(documents: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """documents with `lang_pred`, `lang_share` (0 to 1) and `lang_mixture`, the proportions by language.

    A text that is null, empty or without a letter is `und`, with share 0 and no mixture.
    """

    def predict(column: pa.Array) -> list[pa.Array]:
        shares, lettered = model.mixtures(column)
        known = lettered & (shares.sum(1) > 0) if model.languages else np.zeros(len(column), bool)
        top = shares.argmax(1) if model.languages else np.zeros(len(column), int)
        names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(top, known)]
        mixture = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row > 0.005)] for row in shares]
        best = np.clip(shares.max(1), 0, 1) if model.languages else np.zeros(len(column))
        return [pa.array(names, pa.string()), pa.array(best), pa.array(mixture, pa.map_(pa.string(), pa.float64()))]

    return append_columns(documents, "lang_pred string, lang_share double, lang_mixture map<string,double>", predict, keep_text=keep_text)
