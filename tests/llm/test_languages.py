"""Mixtures of invented languages."""

import random

import numpy as np
import pyarrow as pa

from pantry.llm.languages import GROUPS, LanguageModel, fit_languages

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(language: int, seed: int, n: int) -> str:
    """Words of seven letters that each language uses for itself."""
    chance = random.Random(seed)
    own = random.Random(language).sample(LETTERS, 9)
    return " ".join("".join(chance.choices(own, k=7)) for _ in range(n))


def test_a_small_share_is_found_among_many_languages(spark):
    rows = [(f"l{k:02}", prose(k, k, 3000)) for k in range(30)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    shares, _ = model.mixtures(pa.array([f"{prose(3, 100, 57)} {prose(8, 101, 3)}", prose(3, 102, 60)]))
    assert 0.02 < shares[0][8] < 0.1 and shares[0][3] > 0.9
    assert shares[1][3] == 1


def test_a_text_does_not_depend_on_its_neighbours():
    model = LanguageModel(["a", "b", "c"], np.random.RandomState(5).uniform(-12, -2, (3, GROUPS)).astype(np.float32))
    texts = ["x", "", None, "Q", "ab cd", "é", "one two three four", "zz", "12 b"] + [prose(k, k, 5) for k in range(40)]
    together, _ = model.mixtures(pa.array(texts))
    apart = np.concatenate([model.mixtures(pa.array([t], pa.string()))[0] for t in texts])
    assert np.allclose(together, apart, atol=1e-4)
