"""Token ids of whole texts from a word-end BPE vocabulary file, by way of distinct words.

White space never lies inside a token of such a vocabulary, so the ids of a text
are those of its blank-separated words in a row. Each worker keeps the ids of the
words it has met. Plain Latin words take a fast path through a byte-pair encoder
loaded from the same file; anything else goes to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Words kept by one worker before it starts afresh, to bound its memory.
KEPT_WORDS = 600_000
_END = "\0"
# Latin letters whose lower case and normal form are single characters.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įĲ-ľŁ-ňŊ-ž]+")
# A run of these after a word is split from it as one piece; apostrophes may belong to the word.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _visible_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Words(dict):
    """The ids of every word met so far, as bytes; a new word is encoded when it is first looked up."""

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        if model.get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} is no vocabulary with word ends")
        byte = _visible_bytes()
        ranks = {}
        for token, i in model["vocab"].items():
            bare = token.removesuffix("</w>")
            if all(c in byte for c in bare) and not token.startswith("<|"):
                ranks[bytes(byte[c] for c in bare) + (b"\0" if bare != token else b"")] = i
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if core.isalpha() and (core.isascii() or _PLAIN.fullmatch(core)):
            ids = array("I", self.plain(core.lower() + _END)).tobytes()
            if core != word:
                ids += self[word[len(core):]]
        else:
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.words = _Words(path)

    def encode(self, text: str | None) -> bytes:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
            self.words[""] = b""
        return b"".join(map(self.words.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
