"""Text expressions for dirty feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value once trailing spaces are removed and letters lowered.
MISSING_SPELLINGS = ("", "null")

# First maximal run of digits, decimal points and minus signs.
NUMBER_RUN = "[0-9.-]+"

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the text is NULL, empty or 'null' in any case, ignoring trailing spaces."""
    c = _col(c)
    return c.isNull() | F.lower(F.rtrim(c)).isin(*MISSING_SPELLINGS)


def blank_missing(c) -> Column:
    """The text, or NULL when it is a missing spelling."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def first_number_run(c) -> Column:
    """First run of [0-9.-]; '' when there is none and NULL for NULL input."""
    return F.regexp_extract(_col(c), NUMBER_RUN, 0)


def keep_ascii_digits(c) -> Column:
    """The text with every character other than 0-9 removed."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def strict_timestamp(c) -> Column:
    """Text of the exact form yyyy-MM-dd HH:mm:ss as a valid timestamp_ntz, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def id_list(c) -> Column:
    """Comma-separated id text as array<bigint>.

    Tokens are trimmed of spaces; empty tokens and tokens that are not whole
    numbers are dropped; order and repeats are kept. NULL text gives NULL.
    """
    tokens = F.transform(F.split(_col(c), ","), lambda t: F.trim(t))
    digits = F.filter(tokens, lambda t: t.rlike("^[0-9]+$"))
    ids = F.transform(digits, lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def plain_number_text(x) -> Column:
    """A number (already rounded to at most 2 decimals) in plain notation.

    No exponent, no trailing zeros and no trailing point: 60, 44.44, 40.2, -3.
    """
    d = _col(x).cast("decimal(38,2)")
    s = d.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")
    return F.when(d == 0, F.lit("0")).otherwise(trimmed)
