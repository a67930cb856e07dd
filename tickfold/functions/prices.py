"""Column expressions for price text: blankness, the number grammar, parsing.

All functions return JVM-side Column expressions, so they stay inside
whole-stage code generation and can be used in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 are what Java's String.trim strips; a value
# made only of them counts as blank.
_PAD = r"[\x00-\x20]"

# The price grammar of java.lang.Double.parseDouble, anchored with \A and \z
# so that a trailing line terminator cannot end the match early:
#   optional sign, then NaN or Infinity (exact case),
#   or decimal digits with at most one point, optional exponent, optional f/F/d/D,
#   or a hexadecimal significand with a required binary exponent.
PRICE_TEXT_PATTERN = (
    r"\A" + _PAD + r"*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")" + _PAD + r"*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nonblank(value: Column | str) -> Column:
    """True when the text is present and has a character above U+0020."""
    v = _col(value)
    return v.isNotNull() & v.rlike(r"[^\x00-\x20]")


def is_blank(value: Column | str) -> Column:
    """Exact complement of :func:`is_nonblank` (null counts as blank)."""
    v = _col(value)
    return v.isNull() | ~v.rlike(r"[^\x00-\x20]")


def follows_price_grammar(value: Column | str) -> Column:
    """True when the text, padding ignored, is a number by the price grammar."""
    v = _col(value)
    return v.isNotNull() & v.rlike(PRICE_TEXT_PATTERN)


def parse_price(value: Column | str) -> Column:
    """The nearest double for valid price text, else null.

    Spark's string to double cast is ``Double.parseDouble`` (same grammar,
    padding rule, rounding, overflow to signed infinity and underflow to
    signed zero) plus, on failure, the case-insensitive literals ``nan``,
    ``inf`` and ``infinity``. So a finite result is always right, and only a
    NaN or infinite result needs the grammar check, to tell ``NaN``,
    ``Infinity`` and overflowing numbers from the other spellings. The regular
    expression therefore runs on the rare non-finite rows only.
    """
    v = _col(value)
    return price_from_cast(v, v.try_cast("double"))


def price_from_cast(value: Column | str, cast: Column | str) -> Column:
    """The price given the text and its string to double cast (see :func:`parse_price`).

    ``abs(cast) < Infinity`` is false for NaN, infinities and null, so the
    grammar check runs only for those.
    """
    v, d = _col(value), _col(cast)
    return F.when(F.abs(d) < F.lit(float("inf")), d).when(follows_price_grammar(v), d)


def is_non_positive(price: Column | str) -> Column:
    """At or below zero: includes -0.0, -Infinity and underflow to zero, never NaN."""
    p = _col(price)
    return ~F.isnan(p) & (p <= F.lit(0.0))


REASON_BLANK = "blank"
REASON_UNPARSEABLE = "unparseable"
REASON_NON_POSITIVE = "non_positive"
REASONS = (REASON_BLANK, REASON_UNPARSEABLE, REASON_NON_POSITIVE)
