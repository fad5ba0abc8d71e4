"""Find, join and hide spans of text with SQL functions only.

A span is a struct of kind, start, end and value. Places count characters from 0,
the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def spans_of(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost, non-overlapping matches of `pattern`, in order; `keep` may then drop some by their value.

    The texts between the matches give their places: each match starts where the
    lengths of all gaps and matches before it end. A group that repeats should be
    possessive, so that the regular expression needs no stack on long texts.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def step(state: Column, i: Column) -> Column:
        value = F.get(found_once, i)
        start = state["at"] + F.length(F.get(gaps_once, i))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((start + F.length(value)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # A lambda over one struct holds the two arrays, so that each is computed once.
    both = F.array(F.struct(found.alias("found"), gaps.alias("gaps")))
    found_once = gaps_once = None

    def walk(one: Column) -> Column:
        nonlocal found_once, gaps_once
        found_once, gaps_once = one["found"], one["gaps"]
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.when(F.size(one["found"]) > 0, F.aggregate(F.sequence(F.lit(0), F.size(one["found"]) - 1), start, step,
                                                            lambda state: state["spans"])).otherwise(F.array().cast(SPAN))

    spans = F.get(F.transform(both, walk), F.lit(0))
    return F.filter(spans, lambda s: keep(s["value"])) if keep else spans


def no_spans() -> Column:
    return F.array().cast(SPAN)


def written(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def in_order(spans: Column, kinds: tuple[str, ...], kind_first: bool) -> Column:
    """Sort spans by kind, as listed, and start, or by start first."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int")
    keys = (lambda s: (rank(s), s["start"])) if kind_first else (lambda s: (s["start"], rank(s)))
    keyed = F.transform(spans, lambda s: F.struct(*(k.alias(n) for k, n in zip(keys(s), ("a", "b"))), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


# Characters in a block of a text that is cut at many places.
BLOCK = 512


def _piece(blocks: Column, start: Column, length: Column) -> Column:
    """`length` characters from `start` of the text that is cut into `blocks`, without reading it from its beginning."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor((start + length) / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, length)


def hide(text: Column, spans: Column) -> Column:
    """text with every span replaced by its kind in square brackets; of overlapping spans the first names all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(blocks: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            added = F.concat(_piece(blocks, state["at"], s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(added))).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        rest = lambda state: F.concat(F.array_join(state["out"], ""), _piece(blocks, state["at"], F.greatest(F.size(blocks) * BLOCK - state["at"], F.lit(0))))
        return F.aggregate(ordered, start, step, rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.get(F.transform(F.array(blocks), cut), F.lit(0))).otherwise(text)
