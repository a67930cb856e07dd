"""The batch bar jobs against the one-tick-at-a-time model, on whole tables."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

import model
from tickfold.plans import catalog

SCALES = ["sf0.001", "odd"]


def _rows(base):
    t = pq.read_table(f"{base}/tick_log.parquet", columns=["seq", "key", "value", "ts"])
    ts = t.column("ts").cast("int64").to_pylist()  # microseconds since the epoch
    return list(zip(t.column("seq").to_pylist(), t.column("key").to_pylist(), t.column("value").to_pylist(), ts))


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    base = data_dir(request.param)
    return base, _rows(base)


def _us(ts):
    return model.micros(ts)


def _same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def test_reject_reasons(spark, case):
    base, rows = case
    m = model.run(rows)
    got = {r.seq: r.reason for r in catalog.rejected_ticks(spark, base).collect()}
    assert got == m.reasons
    counts = {r.reason: r.ticks for r in catalog.reject_counts(spark, base).collect()}
    want = Counter(m.reasons.values())
    assert counts == {k: want.get(k, 0) for k in ("blank", "unparseable", "non_positive")}
    dead = sorted(r.seq for r in catalog.dead_letter_ticks(spark, base).collect())
    assert dead == sorted(m.dead_letters)


def test_parsed_prices(spark, case):
    base, rows = case
    want = {s: model.parse(v) for s, k, v, t in rows if not model.is_blank(v) and model.parse(v) is not None}
    got = {r.seq: r.price for r in catalog.parsed_prices_table(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(_same_float(got[s], want[s]) for s in want)


def test_final_bars(spark, case):
    base, rows = case
    m = model.run(rows)
    want = {model.label(w): model.encode(b.tuple()) for (s, w), b in m.bars.items() if (s, w) in m.closed}
    got = {r.key: r.value for r in catalog.final_bars(spark, base).collect()}
    assert got == want


def test_final_bars_by_symbol(spark, case):
    base, rows = case
    m = model.run(rows, by_key=True)
    want = {(s, model.label(w)): model.encode(b.tuple()) for (s, w), b in m.bars.items() if (s, w) in m.closed}
    got = {(r.series, r.key): r.value for r in catalog.final_bars_by_symbol(spark, base).collect()}
    assert got == want
    pending = {(r.series, model.label(_us(r.window_start))) for r in catalog.pending_bars(spark, base).collect()}
    assert pending == {(s, model.label(w)) for (s, w) in m.bars if (s, w) not in m.closed}


def test_hourly_bars(spark, case):
    base, rows = case
    m = model.run(rows, size_s=3600)
    want = {model.label(w): model.encode(b.tuple()) for (s, w), b in m.bars.items() if (s, w) in m.closed}
    got = {r.key: r.value for r in catalog.hourly_bars(spark, base).collect()}
    assert got == want


def test_late_ticks(spark, case):
    base, rows = case
    m = model.run(rows)
    got = {(r.seq, _us(r.window_start), _us(r.stream_time)) for r in catalog.late_ticks(spark, base).collect()}
    assert got == {(s, w, c) for s, _, w, c in m.late}
    mr = model.run(rows, running=True)
    got = {(r.seq, _us(r.stream_time)) for r in catalog.running_late_ticks(spark, base).collect()}
    assert got == {(s, c) for s, _, w, c in mr.late}
    ms = model.run(rows, by_key=True)
    got = {(r.seq, r.series, _us(r.stream_time)) for r in catalog.symbol_late_ticks(spark, base).collect()}
    assert got == {(s, k, c) for s, k, w, c in ms.late}


def test_late_tick_counts_and_outcomes(spark, case):
    base, rows = case
    m = model.run(rows)
    late_per_window = Counter(w for _, _, w, _ in m.late)
    has_bar = {w for (_, w) in m.closed}
    got = {(_us(r.window_start), r.late_ticks, r.has_bar) for r in catalog.late_tick_counts(spark, base).collect()}
    assert got == {(w, n, w in has_bar) for w, n in late_per_window.items()}

    outcomes = {r.seq: (r.outcome, r.window_start and _us(r.window_start)) for r in catalog.tick_outcomes(spark, base).collect()}
    want = {s: (reason, None) for s, reason in m.reasons.items()}
    want.update({s: ("late", w) for s, _, w, _ in m.late})
    want.update({s: ("accepted", w) for s, _, w in m.kept})
    assert outcomes == want
    keys = {s: k for s, k, v, t in rows}
    counts = {(r.key, r.outcome): r.ticks for r in catalog.tick_outcome_counts(spark, base).collect()}
    assert counts == dict(Counter((keys[s], o) for s, (o, _) in want.items()))


def test_running_bars(spark, case):
    base, rows = case
    m = model.run(rows, running=True)
    want = {s: (model.label(w), model.encode(b), hi, lo) for s, _, w, b, hi, lo in m.updates}
    got = {r.seq: (r.key, r.value, r.new_high, r.new_low) for r in catalog.running_bars(spark, base).collect()}
    assert got == want
    extremes = {r.seq: (r.new_high, r.new_low) for r in catalog.new_extreme_ticks(spark, base).collect()}
    assert extremes == {s: (hi, lo) for s, (_, _, hi, lo) in want.items() if hi or lo}
    latest = {r.key: r.value for r in catalog.latest_running_bars(spark, base).collect()}
    assert latest == {model.label(w): model.encode(b.tuple()) for (_, w), b in m.bars.items()}


def test_symbol_tick_outcomes(spark, case):
    base, rows = case
    m = model.run(rows, by_key=True)
    keys = {s: k for s, k, v, t in rows}
    want = {s: (keys[s], reason, None) for s, reason in m.reasons.items()}
    want.update({s: (k, "late", w) for s, k, w, _ in m.late})
    want.update({s: (k, "accepted", w) for s, k, w in m.kept})
    got = {
        r.seq: (r.series, r.outcome, r.window_start and _us(r.window_start))
        for r in catalog.symbol_tick_outcomes(spark, base).collect()
    }
    assert got == want
    counts = {(r.key, r.outcome): r.ticks for r in catalog.symbol_tick_outcome_counts(spark, base).collect()}
    assert counts == dict(Counter((k, o) for k, o, _ in want.values()))
    assert sum(counts.values()) == len(rows)


def test_running_bars_hourly(spark, case):
    base, rows = case
    m = model.run(rows, running=True, size_s=3600)
    want = {s: (model.label(w), model.encode(b), hi, lo) for s, _, w, b, hi, lo in m.updates}
    got = {
        r.seq: (r.key, r.value, r.new_high, r.new_low) for r in catalog.running_bars_hourly(spark, base).collect()
    }
    assert got == want


def test_symbol_running_bars(spark, case):
    base, rows = case
    m = model.run(rows, running=True, by_key=True)
    want = {s: (k, model.label(w), model.encode(b), hi, lo) for s, k, w, b, hi, lo in m.updates}
    got = {
        r.seq: (r.series, r.key, r.value, r.new_high, r.new_low)
        for r in catalog.symbol_running_bars(spark, base).collect()
    }
    assert got == want


def test_running_bars_by_symbol(spark, case):
    base, rows = case
    m = model.run(rows, running=True, by_key=True)
    got = {(r.series, r.key): r.value for r in catalog.running_bars_by_symbol(spark, base).collect()}
    assert got == {(s, model.label(w)): model.encode(b.tuple()) for (s, w), b in m.bars.items()}


def test_ohlc_bars(spark, case):
    base, rows = case
    bars = model.no_lateness_bars(rows)
    got = {_us(r.window_start): (r.key, r.value) for r in catalog.ohlc_bars(spark, base).collect()}
    assert got == {w: (model.label(w), model.encode(b.tuple())) for w, b in bars.items()}


def test_retained_and_table(spark, case):
    base, rows = case
    m = model.run(rows)
    newest = m.newest_kept[None]
    want = {
        w: (b.tuple(), (None, w) not in m.closed)
        for (_, w), b in m.bars.items()
        if w > newest - 86_400_000_000
    }
    got = {
        _us(r.window_start): ((r.open, r.high, r.low, r.close), r.is_open)
        for r in catalog.retained_bars(spark, base).collect()
    }
    assert got.keys() == want.keys()
    for w, (bar, is_open) in want.items():
        assert got[w][1] == is_open
        assert all(_same_float(a, b) for a, b in zip(got[w][0], bar))
    table = {_us(r.window_start): r for r in catalog.final_bar_table(spark, base).collect()}
    assert set(table) == {w for (_, w) in m.closed}
    for w, r in table.items():
        assert model.encode((r.open, r.high, r.low, r.close)) == model.encode(m.bars[(None, w)].tuple())
