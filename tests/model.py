"""A direct, one-tick-at-a-time model of the bar rules, used as the test oracle.

It walks the ticks in ascending seq with plain Python state, the way a
record-at-a-time stream processor would, so it shares no code and no
strategy with the Spark plans under test.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

_GRAMMAR = re.compile(
    r"[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def is_blank(v) -> bool:
    return v is None or all(ord(ch) <= 0x20 for ch in v)


def parse(v):
    """The price of a text, or None when it does not parse."""
    if v is None:
        return None
    s = java_trim(v)
    if not _GRAMMAR.fullmatch(s):
        return None
    sign = -1.0 if s.startswith("-") else 1.0
    body = s.lstrip("+-")
    if body == "NaN":
        return math.nan
    if body == "Infinity":
        return sign * math.inf
    if body[-1] in "fFdD":
        body = body[:-1]
    if body[:2] in ("0x", "0X"):
        try:
            return sign * float.fromhex(body)
        except OverflowError:
            return sign * math.inf
    return sign * float(body)


_CTX = Context(prec=1200)


def fmt6(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    d = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP, context=_CTX)
    s = format(d, "f")
    if math.copysign(1.0, x) < 0 and not s.startswith("-"):
        s = "-" + s
    return s


def encode(bar) -> str:
    return ",".join(fmt6(x) for x in bar)


def round6(x: float) -> float:
    return float(fmt6(x).replace("Infinity", "inf"))


def micros(ts) -> int:
    return int(round(ts.timestamp() * 1_000_000)) if not isinstance(ts, int) else ts


def label(start_us: int) -> str:
    return datetime.fromtimestamp(start_us / 1_000_000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M")


@dataclass
class Bar:
    open: float
    high: float
    low: float
    close: float

    @classmethod
    def first(cls, p):
        return cls(p, p, p, p)

    def add(self, p):
        if p > self.high:
            self.high = p
        if p < self.low:
            self.low = p
        self.close = p

    def tuple(self):
        return (self.open, self.high, self.low, self.close)


@dataclass
class Run:
    """Everything one pass over the ticks produces."""

    dead_letters: list = field(default_factory=list)  # seq
    reasons: dict = field(default_factory=dict)  # seq -> reason
    late: list = field(default_factory=list)  # (seq, series, window_us, stream_time_us)
    kept: list = field(default_factory=list)  # (seq, series, window_us)
    bars: dict = field(default_factory=dict)  # (series, window_us) -> Bar
    closed: set = field(default_factory=set)  # (series, window_us)
    newest_kept: dict = field(default_factory=dict)  # series -> max kept ts
    updates: list = field(default_factory=list)  # (seq, series, window_us, bar tuple, new_high, new_low)


def run(rows, *, running: bool = False, by_key: bool = False, size_s: int = 60) -> Run:
    """rows: iterable of (seq, key, value, ts_micros)."""
    size = size_s * 1_000_000
    out = Run()
    clock: dict = {}
    for seq, key, value, ts in sorted(rows, key=lambda r: r[0]):
        series = key if by_key else None
        if is_blank(value):
            out.dead_letters.append(seq)
            out.reasons[seq] = "blank"
            continue
        p = parse(value)
        if p is None:
            out.reasons[seq] = "unparseable"
            continue
        if not running and p <= 0:
            out.reasons[seq] = "non_positive"
            continue
        w = ts - ts % size
        c = clock.get(series)
        if c is not None and w + size <= c:
            out.late.append((seq, series, w, c))
            continue
        clock[series] = ts if c is None else max(c, ts)
        out.kept.append((seq, series, w))
        k = (series, w)
        bar = out.bars.get(k)
        if bar is None:
            out.bars[k] = Bar.first(p)
            out.updates.append((seq, series, w, out.bars[k].tuple(), False, False))
        else:
            hi = not math.isnan(bar.open) and not math.isnan(p) and p > round6(bar.high)
            lo = not math.isnan(bar.open) and not math.isnan(p) and p < round6(bar.low)
            bar.add(p)
            out.updates.append((seq, series, w, bar.tuple(), hi, lo))
        newest = out.newest_kept.get(series)
        out.newest_kept[series] = ts if newest is None else max(newest, ts)
    for (series, w) in out.bars:
        if out.newest_kept[series] >= w + size:
            out.closed.add((series, w))
    return out


def no_lateness_bars(rows, size_s: int = 60) -> dict:
    """Bars of all positive prices, no lateness: window -> Bar."""
    size = size_s * 1_000_000
    bars: dict = {}
    for seq, key, value, ts in sorted(rows, key=lambda r: r[0]):
        if is_blank(value):
            continue
        p = parse(value)
        if p is None or p <= 0:
            continue
        w = ts - ts % size
        if w in bars:
            bars[w].add(p)
        else:
            bars[w] = Bar.first(p)
    return bars


def split_fields(v: str) -> list:
    if v == "":
        return [""]
    f = v.split(",")
    while f and f[-1] == "":
        f.pop()
    return f


def decode(v):
    """Lenient bar decoding: a 4-tuple or None."""
    if v is None:
        return None
    f = split_fields(v)
    if len(f) != 4:
        return None
    vals = [parse(x) for x in f]
    if any(x is None for x in vals):
        return None
    return tuple(vals)
