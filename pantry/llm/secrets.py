"""Find credentials in texts with SQL functions only: fixed forms, and strings that look random.

Assignments to secret names, access keys and long hexadecimal strings are found by
their form. Other long strings are tested for randomness. The encoding is inferred
from the characters used; then three statistics are compared with what ordinary
words, names and paths of that length would give:

- chi-squared: how evenly the characters of the encoding are used;
- runs: how often the string changes between small letters, capitals and digits;
- serial correlation: how much a character tells about the next one.

The joint evidence gives a bound on the chance that an ordinary string looks this
random. The Benjamini-Hochberg rule, applied to strings of like length over the
whole corpus, then keeps the share of false finds below a chosen level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.spans import no_spans, spans_of

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
LONG = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-="
FALSE_SHARE = 0.01
# Evidence is kept in steps of a tenth of a power of ten, up to this many steps.
STEPS = 300
# Chance that two letters drawn from ordinary text are the same, and that neighbours differ in kind.
SAME_LETTER, CHANGE = 0.066, 0.12


def strict_secrets(text: Column) -> Column:
    """Spans of the three fixed forms, by kind and then start."""
    when = lambda condition, spans: F.when(condition, spans).otherwise(no_spans())
    return F.concat(
        when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")),
             spans_of(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 12)),
        when(F.contains(text, F.lit("AKIA")), spans_of(text, "access", ACCESS, lambda v: F.length(v) >= 18)),
        when(text.rlike(HEX), spans_of(text, "hex", HEX)))


def evidence(value: Column) -> Column:
    """Tenths of the power of ten by which an ordinary string is unlikely to look as random as value."""
    n = F.length(value).cast("double")
    has = lambda pattern: value.rlike(pattern)
    symbols = (F.when(~has("[^0-9A-F]") | ~has("[^0-9a-f]"), 16).when(~has("[^0-9a-z]") | ~has("[^0-9A-Z]"), 36)
               .when(~has("[^0-9A-Za-z]"), 62).otherwise(64)).cast("double")
    letters = F.split(F.lit(ALPHABET), "")
    squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.when(
        c != "", F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2))).otherwise(0.0))
    uneven = squares * symbols / n - n
    extra = (n - 1) * F.greatest(symbols * SAME_LETTER - 1, F.lit(0.05))
    evenness = (symbols - 1 + extra - uneven) / F.sqrt(2 * (symbols - 1 + 2 * extra))

    runs = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"))
    changes = (runs - 1 - (n - 1) * CHANGE) / F.sqrt((n - 1) * CHANGE * (1 - CHANGE))

    # One pass over the characters adds up all that the correlation of neighbours needs.
    def step(state: Column, c: Column) -> Column:
        code = F.position(c, F.lit(ALPHABET)).cast("double")
        return F.when(c == "", state).otherwise(F.struct(
            F.when(state["first"] == 0, code).otherwise(state["first"]).alias("first"), code.alias("last"),
            (state["total"] + code).alias("total"), (state["squares"] + code * code).alias("squares"),
            (state["products"] + state["last"] * code).alias("products")))

    def loose_neighbours(state: Column) -> Column:
        mean = state["total"] / n
        spread = state["squares"] - state["total"] * mean
        joint = state["products"] - mean * (2 * state["total"] - state["first"] - state["last"]) + (n - 1) * mean * mean
        # Ordinary strings keep to one kind of character for long, which correlates neighbours.
        return (0.5 - joint / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n - 1) / 2

    start = F.struct(*(F.lit(0.0).alias(name) for name in ("first", "last", "total", "squares", "products")))
    loose = F.aggregate(F.split(value, ""), start, step, loose_neighbours)

    z = (F.least(evenness, F.lit(20.0)) + F.least(changes, F.lit(20.0)) + F.least(loose, F.lit(20.0))) / F.sqrt(F.lit(3.0))
    tenths = lambda z: F.least(F.when(z > 0, F.floor((z * z / 2 + 0.693) / 2.302585 * 10)).otherwise(0), F.lit(STEPS)).cast("int")
    return F.get(F.transform(F.array(z), tenths), F.lit(0))  # so that z is worked out once


def _long_strings(text: Column, strict: Column) -> Column:
    """Long strings that overlap no strict find, with their evidence and length class."""
    found = F.when(text.rlike(LONG), spans_of(text, "random", LONG)).otherwise(no_spans())
    free = F.filter(found, lambda s: ~F.exists(strict, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return F.transform(free, lambda s: F.struct(
        s.alias("span"), evidence(s["value"]).alias("evidence"),
        F.least(F.floor(F.log2(F.length(s["value"]) / 20.0)), F.lit(6)).cast("int").alias("band")))


def needed_evidence(documents: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """By length class, the least evidence at which the share of false finds stays below `false_share`."""
    text = F.col("text")
    counts = (documents.where(text.rlike(LONG)).select("text").withColumn("strict", strict_secrets(text))
              .select(F.explode(_long_strings(text, F.col("strict"))).alias("s"))
              .groupBy("s.band", "s.evidence").count().collect())  # at most 7 classes of 301 steps
    needed = {}
    for band in {row["band"] for row in counts}:
        rows = sorted(((r["evidence"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        tested, above = sum(c for _, c in rows), 0
        for level, count in rows:
            above += count
            if 10 ** (-level / 10) <= false_share * above / tested:
                needed[band] = level
    return needed


def find_secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """documents with `strict_spans` and `added_spans`, arrays of kind, start, end and value.

    Added spans are strings that look random and overlap no strict span. Null and
    empty texts have neither. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumn("strict_spans", strict_secrets(text))
    needed = needed_evidence(documents, false_share)
    if not needed:
        return found.withColumn("added_spans", no_spans())
    levels = F.create_map(*(F.lit(v) for pair in needed.items() for v in pair))
    random = F.filter(_long_strings(text, F.col("strict_spans")), lambda s: F.coalesce(s["evidence"] >= levels[s["band"]], F.lit(False)))
    return found.withColumn("added_spans", F.when(text.rlike(LONG), F.transform(random, lambda s: s["span"])).otherwise(no_spans()))
