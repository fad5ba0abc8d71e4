"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with notices.

A logistic regression over sparse word n-grams assigns paragraphs to licence
families. It learns from the notices below, each with words left out and other
text around it, against ordinary paragraphs of the corpus. A paragraph that speaks
of a licence without reaching the calibrated probability for any family is
`unknown`. The share of a notice's word pairs that the paragraph holds confirms a
prediction or turns it into `unknown` too. Each line is such a paragraph, and so is
each stretch of words that holds most of a notice across line ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.llm.batches import about, pieces
from pantry.llm.words import hash_words, mix, text_bytes

UNKNOWN = "unknown"
# Usual notices of common licence families.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Licensed under the BSD License.", "Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"],
    "lgpl": ["Licensed under the GNU Lesser General Public License.", "under the terms of the GNU Lesser General Public License",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "isc": ["Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
# Short identifiers, as in source files.
IDENTIFIERS = {"apache-2.0": "Apache-2.0", "mit": "MIT", "bsd": "BSD-3-Clause", "gpl-3.0": "GPL-3.0-only", "gpl-2.0": "GPL-2.0-only",
               "lgpl": "LGPL-2.1-only", "mpl-2.0": "MPL-2.0", "isc": "ISC", "unlicense": "Unlicense", "cc-by": "CC-BY-4.0",
               "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0"}
for _family, _identifier in IDENTIFIERS.items():
    NOTICES[_family].append(f"SPDX-License-Identifier: {_identifier}")
# Words that tell licences apart which share most of their notice. A notice must hold one group of its family, and none of
# the other words.
TELLING = {"apache-2.0": ["apache 2"], "mit": ["mit", "permission granted"], "bsd": ["bsd", "redistribution"], "gpl-3.0": ["general 3", "gpl 3"],
           "gpl-2.0": ["general 2", "gpl 2"], "lgpl": ["lesser", "lgpl"], "mpl-2.0": ["mozilla 2", "mpl 2"], "isc": ["isc", "permission fee"],
           "unlicense": ["unlicense", "unencumbered"], "cc-by": ["by", "attribution"], "cc-by-sa": ["sa", "sharealike"],
           "cc-by-nc": ["nc", "noncommercial"]}
APART = "affero agpl eclipse epl nd noderivatives noderivs lesser lgpl mozilla mpl apache sa sharealike nc noncommercial".split()
# Phrases that speak of a licence without naming one.
CUES = ["licensed under", "released under the", "under the terms of the", "the license", "a license", "public license", "all rights reserved"]
MAX_ORDINARY = 2_000
NEEDED_OVERLAP = 0.7


@dataclass
class Grams:
    """One- to three-word groups of texts: their hashes, and their first and last words.

    Words have their line and the first word of their paragraph, texts their first line.
    Paragraphs end at lines without words, and no group reaches beyond one.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    line: np.ndarray
    opening: np.ndarray
    first: np.ndarray


def word_grams(column: pa.Array) -> Grams:
    """The word groups of every text."""
    data, offsets = text_bytes(column)
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10)]))
    words = hash_words(data, cuts if len(data) else offsets, alphanumeric=True)
    line, first = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)), np.searchsorted(cuts, offsets)
    opens = np.ones(len(line), bool)
    opens[1:] = (np.diff(line) > 1) | (np.diff(np.searchsorted(first, line, "right")) > 0)
    place = np.arange(len(line))
    opening = np.maximum.accumulate(np.where(opens, place, 0))
    hashes, starts, ends, joined = [words.hashes], [place], [place], words.hashes
    for k in (1, 2):
        joined = mix(joined[:-1] * np.uint64(5) + words.hashes[k:]) if len(joined) > 1 else joined[:0]
        start = np.flatnonzero(opening[:len(joined)] == opening[k:]) if len(joined) else place[:0]
        hashes.append(joined[start])
        starts.append(start)
        ends.append(start + k)
    return Grams(np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends), line, opening, first)


class LicenceModel:
    """Weights of the n-grams of notices, by family, with an `ordinary` class first."""

    def __init__(self, ordinary: list[str], seed: int = 3, rounds: int = 300):
        chance = np.random.RandomState(seed)
        self.families = sorted(NOTICES)
        filler = [p.split() for p in ordinary if p.strip()] or [["text"]]
        texts, labels = [" ".join(p) for p in filler], [0] * len(filler)
        for label, family in enumerate(self.families, 1):
            for notice in NOTICES[family]:
                for k in range(30):
                    words = [w for w in notice.split() if k == 0 or chance.rand() > 0.08]
                    around = filler[chance.randint(len(filler))][:chance.randint(30)] if k % 2 else []
                    texts.append(" ".join(words + around))
                    labels.append(label)
        for cue in CUES:
            texts += [f"{cue} {' '.join(filler[chance.randint(len(filler))][:8])}" for _ in range(10)]
            labels += [0] * 10
        self.grams = np.unique(word_grams(pa.array([n for f in self.families for n in NOTICES[f]])).hashes)
        x = self._present(pa.array(t.replace("\n", " ") for t in texts), len(texts))
        y = np.eye(len(self.families) + 1)[labels]
        self.weights, self.bias = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])
        share = y.mean(0)
        for _ in range(rounds):  # gradient steps with classes weighted alike
            error = (y - self._probabilities(x)) / (share[labels][:, None] * y.shape[1] * len(y))
            self.weights += 4 * (x.T @ error) - 1e-4 * self.weights
            self.bias += 4 * error.sum(0)
        # The probability a family needs: what nearly no ordinary paragraph reaches.
        self.needed = max(0.5, float(np.quantile(self._probabilities(x)[np.array(labels) == 0, 1:].max(1), 0.999)))
        grams = lambda t: word_grams(pa.array([t])).hashes
        self.notices = [[np.unique(grams(n)) for n in NOTICES[f]] for f in self.families]
        self.cues = np.array([grams(c)[-1] for c in CUES])
        one = lambda word: grams(word)[0]
        self.telling = [[np.array([one(w) for w in group.split()]) for group in TELLING[f]] for f in self.families]
        own = [{w for group in TELLING[f] for w in group.split()} for f in self.families]
        self.foreign = [np.array([one(w) for w in APART if w not in words]) for words in own]
        # Of every notice: which grams it has, and how many words it may take up with a few others among them.
        self.parts = [(np.isin(self.grams, grams(n)), len(n.split()) * 5 // 4 + 3) for f in self.families for n in NOTICES[f]]

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are grams of notices, and the numbers of those."""
        at = np.minimum(np.searchsorted(self.grams, hashes), len(self.grams) - 1)
        found = np.flatnonzero(self.grams[at] == hashes)
        return found, at[found]

    def _present(self, column: pa.Array, paragraphs: int) -> np.ndarray:
        grams = word_grams(column)
        found, at = self._known(grams.hashes)
        x = np.zeros((paragraphs, len(self.grams)), np.float32)
        x[grams.line[grams.start[found]], at] = 1
        return x

    def _probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def _overlap(self, family: int, x: np.ndarray) -> tuple[float, int]:
        """The largest share of a notice of the family that is present, and how many grams that is."""
        held = self.grams[x > 0]
        return max((float(inside.mean()), int(inside.sum())) for n in self.notices[family] for inside in [np.isin(n, held)])

    def _tells(self, family: int, grams: Grams, first: int, last: int) -> bool:
        """Whether the words from first to last, and one on either side, tell the family from its likes."""
        words = grams.hashes[max(first - 1, 0):last + 2]  # the hashes begin with those of single words
        return any(np.isin(group, words).all() for group in self.telling[family]) and not np.isin(self.foreign[family], words).any()

    def _wrapped(self, grams: Grams, gram: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, str, float, float]]:
        """(first word, last word, family, probability, overlap) of the notices that run over line ends."""
        order = np.lexsort((start, gram))
        gram, start, end = gram[order], start[order], end[order]
        # A gram counts once in a stretch of words, so only for stretches that begin after its last occurrence.
        after = np.zeros(len(gram), np.int64)
        after[1:] = np.where(gram[1:] == gram[:-1], start[:-1] + 1, 0)
        after = np.maximum(after, grams.opening[start])
        line, size, found = grams.line, len(grams.line) + 1, set()
        for has, reach in self.parts:
            mine = np.flatnonzero(has[gram])
            s, e, g = start[mine], end[mine], gram[mine]
            low = np.maximum(after[mine], e - reach + 1)
            fits = low <= s
            count = np.cumsum(np.bincount(low[fits], minlength=size) - np.bincount(s[fits] + 1, minlength=size))
            enough, at = np.flatnonzero(count >= NEEDED_OVERLAP * has.sum()), 0
            if not len(enough):
                continue
            by_start = np.argsort(s, kind="stable")
            s, e, g = s[by_start], e[by_start], g[by_start]
            while at < len(enough):
                near = enough[at:np.searchsorted(enough, enough[at] + reach)]
                best = near[len(near) - 1 - int(count[near][::-1].argmax())]
                at = int(np.searchsorted(enough, max(best, near[-1]) + 1))
                inside = slice(*np.searchsorted(s, [best, best + reach]))
                joined = (e[inside] > s[inside]) & (e[inside] < best + reach) & (grams.opening[s[inside]] == grams.opening[best])
                a, b, kind = s[inside][joined], e[inside][joined], g[inside][joined]
                # A line at either end belongs to the notice if that goes on over the line end, or has several grams there.
                while len(a) and line[a.min()] < line[b.max()]:
                    for edge in (line[a.min()], line[b.max()]):
                        touching = (line[a] == edge) | (line[b] == edge)
                        if not (line[a] != line[b])[touching].any() and len(np.unique(kind[touching])) < 3:
                            a, b, kind = a[~touching], b[~touching], kind[~touching]
                            break
                    else:
                        found.add((int(a.min()), int(b.max())))
                        break
        if not found:
            return []
        by_start = np.argsort(start, kind="stable")
        gram, start, end = gram[by_start], start[by_start], end[by_start]
        sure = []
        for a, b in found:
            inside = slice(*np.searchsorted(start, [a, b + 1]))
            x = np.zeros(len(self.grams), np.float32)
            x[gram[inside][end[inside] <= b]] = 1
            p = self._probabilities(x[None])[0, 1:]
            family = int(p.argmax())
            overlap, held = self._overlap(family, x)
            if p[family] >= self.needed and overlap >= NEEDED_OVERLAP:
                name = self.families[family] if self._tells(family, grams, a, b) else UNKNOWN
                sure.append((-held, a, b, name, float(p[family]), overlap))
        # Of notices that share words the fullest one counts.
        taken, kept = np.zeros(size, bool), []
        for _, a, b, *rest in sorted(sure):
            if not taken[a:b + 1].any():
                taken[a:b + 1] = True
                kept.append((a, b, *rest))
        return kept

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, str, float, float]]:
        """(text, line, family, probability, overlap with its closest notice) of every licence notice."""
        grams = word_grams(column)
        found, at = self._known(grams.hashes)
        line, covered, told = grams.line, np.zeros(len(grams.line), bool), set()

        def place(k: int) -> tuple[int, int]:
            text = int(np.searchsorted(grams.first, k, "right")) - 1
            return text, int(k - grams.first[text])

        for a, b, family, p, overlap in self._wrapped(grams, at, grams.start[found], grams.end[found]):
            covered[a:b + 1] = True
            told.update(range(int(line[a]), int(line[b]) + 1))
            yield *place(line[a]), family, p, overlap
        # The other words are judged line by line.
        free = ~covered[grams.start] & ~covered[grams.end]
        cued = np.unique(line[grams.start[free & np.isin(grams.hashes, self.cues)]])
        start, end = grams.start[found], grams.end[found]
        single = free[found] & (line[start] == line[end])
        own, at = line[start[single]], at[single]
        # Single words such as "the" are in most lines; three known n-grams are the least a notice has.
        several = np.flatnonzero(np.bincount(own, minlength=1) >= 3)
        chosen = np.union1d(cued, several)
        for begin in range(0, len(chosen), 4096):
            part = chosen[begin:begin + 4096]
            row = np.minimum(np.searchsorted(part, own), len(part) - 1)
            mine = part[row] == own
            x = np.zeros((len(part), len(self.grams)), np.float32)
            x[row[mine], at[mine]] = 1
            p = self._probabilities(x)
            best = p[:, 1:].argmax(1)
            unclear = np.isin(part, cued)
            for i in np.flatnonzero((p[:, 1:].max(1) >= self.needed) | unclear):
                overlap, _ = self._overlap(best[i], x[i])
                like = p[i, best[i] + 1] >= self.needed and overlap >= NEEDED_OVERLAP
                known = start[single][row == i][mine[row == i]]
                sure = like and self._tells(best[i], grams, int(known.min()), int(known.max()))
                if like or unclear[i] and int(part[i]) not in told:
                    yield *place(part[i]), self.families[best[i]] if sure else UNKNOWN, float(p[i, best[i] + 1]), overlap


def find_licences(documents: DataFrame, max_ordinary: int = MAX_ORDINARY) -> DataFrame:
    """Rows doc_id, paragraph, family, probability, overlap: one for each line that holds a licence notice.

    `paragraph` is the number of the line, from 0. A notice wrapped over several lines
    gives one row, with the line on which it begins; it ends at a line without words.
    About `max_ordinary` texts of the corpus, drawn at random, serve as examples of
    ordinary paragraphs. A licence that shares its wording with a known family, but not
    the words that tell that apart, is `unknown`. Null and empty texts give no rows.
    """
    cue = r"(?i)licen[sc]e|rights reserved|redistribut|hereby granted|public domain"
    sample = (about(documents.select("text"), max_ordinary).select(F.substring_index("text", "\n", 1).alias("line"))
              .where(F.col("line").isNotNull() & ~F.col("line").rlike(cue)).orderBy("line"))
    model = LicenceModel([row["line"] for row in sample.collect()])
    schema = T.StructType([documents.schema["doc_id"]]).add("paragraph", "integer").add("family", "string").add(
        "probability", "double").add("overlap", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                if rows := list(model.find(part.column("text"))):
                    text, *rest = zip(*rows)
                    kinds = (pa.int32(), pa.string(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text, pa.int64())),
                                                      *(pa.array(c, k) for c, k in zip(rest, kinds))], schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
