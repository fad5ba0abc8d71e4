"""Benchmark items in texts, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from pantry.llm import decontamination
from pantry.llm.decontamination import find_leaks

FILLER = " ".join(f"filler{k}" for k in range(150))


def words(item: int, n: int) -> str:
    return " ".join(f"item{item}word{k}" for k in range(n))


def found(spark, texts, items, columns):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, spark.createDataFrame(items, columns)).collect()}


def test_short_items_are_found(spark):
    texts = [f"{FILLER} {words(n, n)}. {FILLER}" for n in range(1, 9)] + [words(n, n) for n in range(1, 9)] + [FILLER]
    items = [(n, words(n, n)) for n in range(1, 9)]
    assert found(spark, texts, items, "item_id long, text string") == {(k, k % 8 + 1) for k in range(16)}


def test_answers_of_one_word_are_found_and_needed(spark):
    texts = [f"{FILLER} {words(1, 12)}? Paris! {FILLER}", f"{FILLER} {words(1, 12)}? {FILLER}"]
    assert found(spark, texts, [(1, words(1, 12), "Paris")], "item_id long, text string, answer string") == {(0, 1)}


def test_scores_do_not_depend_on_the_shards(spark, monkeypatch):
    chance = random.Random(6)
    texts = [" ".join(f"word{min(chance.randrange(300), chance.randrange(300))}" for _ in range(chance.randrange(16, 90))) for _ in range(40)]
    edited = [" ".join(w for w in t.split() if chance.random() > 0.15) for t in texts]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")
    scores = lambda: {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(documents, items).collect()}
    whole = scores()
    monkeypatch.setattr(decontamination, "SHARD_ITEMS", 10)
    assert len(whole) > 30 and scores() == pytest.approx(whole, abs=1e-5)


def plain_leaks(texts, items):
    """Every item scored against every window by BM25, without an index; the score of each item found in a text."""
    split = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [split(item) for item in items]
    stretches = [(i, Counter(w[at:at + 64])) for i, w in enumerate(items) for at in range(0, len(w), 64) if at == 0 or len(w) - at >= 16]
    frequency = Counter(word for _, stretch in stretches for word in stretch)
    mean = sum(stretch.total() for _, stretch in stretches) / len(stretches)

    def weights(stretch):
        found = {word: math.log(1 + (len(stretches) - frequency[word] + 0.5) / (frequency[word] + 0.5))
                 * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * stretch.total() / mean)) for word, n in stretch.items()}
        return {word: weight / sum(found.values()) for word, weight in found.items()}

    weighted, best = [(i, weights(stretch)) for i, stretch in stretches], {}
    for doc, words in enumerate(map(split, texts)):
        for at in range(0, len(words), 64):
            window = set(words[at:at + 128])
            for i, weight in weighted:
                score = sum(weight[word] for word in window & weight.keys())
                near = words[max(0, at - len(items[i])):at + 128 + len(items[i])]
                pairs, cut = set(zip(near, near[1:])), len(items[i]) - len(items[i]) // 4
                shares = [sum(pair in pairs for pair in zip(part, part[1:])) / (len(part) - 1) for part in (items[i][:cut], items[i][cut:])]
                if score >= 0.6 and min(shares) >= 0.5:
                    best[doc, i] = max(best.get((doc, i), 0), score)
    return best


def test_equals_scoring_every_item(spark):
    """Items of 8 to 200 words, edited more and more, between words that the items have too."""
    chance = random.Random(11)
    prose = lambda n: [f"Word{min(chance.randrange(400), chance.randrange(400))}é" for _ in range(n)]
    items = [" ".join(prose(chance.choice((8, 20, 63, 64, 65, 80, 130, 200)))) for _ in range(60)]
    texts = [None, "", "?!", " ".join(prose(900))]
    for k in range(240):
        kept = [w if chance.random() > k % 12 / 25 else "other" for w in items[k % 60].split()]
        texts.append(", ".join(prose(chance.randrange(150)) + kept + prose(chance.randrange(150))))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    wanted = plain_leaks(texts, items)
    assert 120 < len(wanted) < 240 and len(found) == len(wanted)
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found} == pytest.approx(wanted, abs=1e-5)
