"""Shared expressions against plain-Python versions on generated inputs."""

import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pantry.functions import first_number_run, id_list, is_missing, keep_ascii_digits, plain_number_text, round_ratio

TEXT = st.text(alphabet="0123456789.- ,;xkmKMnulNUL\t", max_size=14)


def _run(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_text_expressions(spark, values):
    got_run = _run(spark, values, first_number_run(F.col("s")))
    got_digits = _run(spark, values, keep_ascii_digits(F.col("s")))
    got_missing = _run(spark, values, is_missing(F.col("s")))
    got_ids = _run(spark, values, id_list(F.col("s")))
    for v, run, digits, missing, ids in zip(values, got_run, got_digits, got_missing, got_ids):
        if v is None:
            assert (run, digits, missing, ids) == (None, None, True, None)
            continue
        m = re.search(r"[0-9.-]+", v)
        assert run == (m.group(0) if m else "")
        assert digits == re.sub(r"[^0-9]", "", v)
        assert missing == (v.rstrip(" ").lower() in ("", "null"))
        tokens = [t.strip(" ") for t in v.split(",")]
        assert ids == [int(t) for t in tokens if re.fullmatch(r"[0-9]+", t) and int(t) < 2 ** 63]


def _half_away(n, d):
    """n / d rounded half away from zero to 2 decimals, computed exactly."""
    q = Fraction(n, d)
    sign = -1 if q < 0 else 1
    return sign * float(Fraction(int(abs(q) * 100 + Fraction(1, 2)), 100))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(-10 ** 6, 10 ** 6)), min_size=1, max_size=60))
def test_round_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            assert g == _half_away(n, d)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10 ** 8, 10 ** 8), min_size=1, max_size=60))
def test_plain_number_text(spark, cents):
    values = [c / 100 for c in cents]
    got = _run(spark, values, plain_number_text(F.col("s")), schema="s double")
    for v, g in zip(values, got):
        text = format(Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), "f")
        text = text.rstrip("0").rstrip(".") if "." in text else text
        assert g == ("0" if text in ("-0", "") else text)
