"""Column expressions for windows, bar labels and the bar text encoding.

Window arithmetic works on epoch microseconds, so results do not depend on
the session time zone: windows are epoch-aligned and labels are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.functions.prices import follows_price_grammar

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY_MICROS = 86_400 * MICROS_PER_SECOND

# Encoded bar: open,high,low,close with six decimals each, rounded half up from
# the shortest decimal of the double, with '.' as the point (java.util.Formatter).
BAR_FORMAT = "%.6f,%.6f,%.6f,%.6f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, size_seconds: int = MINUTE) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + size) holding ts."""
    us = F.unix_micros(_col(ts))
    size = F.lit(size_seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, size))


def window_index(start: Column | str, size_seconds: int = MINUTE) -> Column:
    """Number of whole windows between the epoch and a window start."""
    return F.floor(F.unix_micros(_col(start)) / F.lit(size_seconds * MICROS_PER_SECOND)).cast("long")


def window_end(start: Column | str, size_seconds: int = MINUTE) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(size_seconds * MICROS_PER_SECOND))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    us = F.unix_micros(_col(ts))
    days = ((us - F.pmod(us, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def window_label(start: Column | str) -> Column:
    """A window start as yyyy-MM-dd'T'HH:mm in UTC."""
    us = F.unix_micros(_col(start))
    in_day = F.pmod(us, F.lit(DAY_MICROS))
    minutes = (in_day / F.lit(60 * MICROS_PER_SECOND)).cast("long")
    return F.format_string(
        "%sT%02d:%02d", utc_date(_col(start)).cast("string"), (minutes / 60).cast("long"), minutes % 60
    )


def encode_bar(open_: Column | str, high: Column | str, low: Column | str, close: Column | str) -> Column:
    """The bar as text; a null bar (null open) gives null, never the word 'null'."""
    o = _col(open_)
    return F.when(o.isNotNull(), F.format_string(BAR_FORMAT, o, _col(high), _col(low), _col(close)))


def round6(x: Column | str) -> Column:
    """A price as the bar text holds it: six decimals, read back as a double."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string("%.6f", c).cast("double"))


def bar_fields(value: Column | str) -> Column:
    """Split bar text at every comma, dropping trailing empty fields."""
    return F.split(F.regexp_replace(_col(value), r",+\z", ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


BAR_COLUMNS = ("open", "high", "low", "close")


def decode_bar(value: Column | str) -> Column:
    """Struct(open, high, low, close) of bar text, or null.

    The bar is null unless the text has exactly four fields after trailing
    empty ones are dropped, and each field is a number by the price grammar.
    """
    fields = bar_fields(value)
    ok = _col(value).isNotNull() & (F.size(fields) == 4)
    for i in range(4):
        ok = ok & follows_price_grammar(_field(fields, i))
    return F.when(ok, F.struct(*[_field(fields, i).try_cast("double").alias(n) for i, n in enumerate(BAR_COLUMNS)]))


def readable_bar(value: Column | str) -> Column:
    """True, or an error that fails the job: for a filter, which runs whatever columns are read.

    Fields after the fourth are ignored; fewer than four fields, or a first-four
    field that is not a number, raises the error. A null value is fine.
    """
    v = _col(value)
    fields = bar_fields(v)
    bad = F.size(fields) < 4
    for i in range(4):
        bad = bad | ~F.coalesce(follows_price_grammar(_field(fields, i)), F.lit(False))
    message = F.concat(F.lit("undecodable bar record: "), F.substring(v, 1, 200))
    return F.when(v.isNotNull() & bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def leading_bar(value: Column | str) -> Column:
    """Struct(open, high, low, close) of the first four fields of readable bar text; null for a null value."""
    fields = bar_fields(value)
    parsed = F.struct(*[_field(fields, i).try_cast("double").alias(n) for i, n in enumerate(BAR_COLUMNS)])
    return F.when(_col(value).isNotNull(), parsed)
