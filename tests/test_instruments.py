"""Instruments, causes of late ticks and the second feed against one-tick-at-a-time models."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from tickfold.plans import catalog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    base = data_dir(request.param)
    t = pq.read_table(f"{base}/tick_log.parquet", columns=["seq", "key", "value", "ts"])
    columns = [t.column("seq"), t.column("key"), t.column("value"), t.column("ts").cast("int64")]
    return base, sorted(zip(*[c.to_pylist() for c in columns], strict=True))


def price(value):
    found = None if model.is_blank(value) else model.parse(value)
    return None if found is None or found <= 0 else found


def plain(key):
    return "".join(c.upper() if "a" <= c <= "z" else c for c in model.java_trim(key))


def test_instrument_bars(spark, case):
    base, rows = case
    forms = {plain(k) for _, k, _, _ in rows if k is not None}

    def instrument(form):
        venues = [f for f in forms if f.startswith(f"{form}.")]
        return venues[0] if "." not in form and len(venues) == 1 else form

    named = [(s, instrument(plain(k)), v, t) for s, k, v, t in rows if k is not None and plain(k)]
    assert len({k for _, k, _, _ in named}) < len({k for _, k, _, _ in rows})
    m = model.run(named, by_key=True)
    want = sorted((s, model.label(w), model.encode(m.bars[s, w].tuple())) for s, w in m.closed)
    assert sorted(map(tuple, catalog.instrument_bars(spark, base).collect())) == want


def test_late_tick_causes(spark, case):
    base, rows = case
    minute, top, lost, before = 60_000_000, [], Counter(), {}
    for s, _, v, t in rows:
        if price(v) is None:
            continue
        end = t - t % minute + minute
        if len(top) and top[0][0] >= end and (len(top) == 1 or top[1][0] < end):
            lost[top[0][1]] += 1
        before[s] = top[0][0] if top else None
        top = sorted([*top, (t, s)], reverse=True)[:2]
    want = {s: (before[s], n) for s, n in lost.items()}
    found = catalog.late_tick_causes(spark, base).collect()
    assert {r.seq: (r.previous_time and model.micros(r.previous_time), r.lost_ticks) for r in found} == want
    assert len(found) == len(want) > 0


def test_feed_cross_check(spark, case):
    base, rows = case
    log = defaultdict(list)
    for s, k, v, t in rows:
        if k is not None and price(v) is not None and math.isfinite(price(v)):
            log[k].append((t, s, price(v)))
    for ticks in log.values():
        ticks.sort()
    t = pq.read_table(f"{base}/feed_records.parquet")
    t = t.set_column(t.schema.get_field_index("timestamp"), "timestamp", t.column("timestamp").cast("int64"))
    want = {}
    for r in t.to_pylist():
        value = None if r["value"] is None else r["value"].decode(errors="replace")
        p = price(value)
        if r["key"] is None or p is None or not math.isfinite(p):
            continue
        key = r["key"].decode()
        at = bisect_right(log[key], (r["timestamp"], math.inf)) - 1
        last = log[key][at] if at >= 0 else (None, None, None)
        want[r["topic"], r["partition"], r["offset"]] = (key, r["timestamp"], p, last[1], last[0], last[2])
    found = catalog.feed_cross_check(spark, base).collect()
    got = {(r.topic, r.partition, r.offset): (r.series, model.micros(r.ts), r.price, r.log_seq, r.log_ts and model.micros(r.log_ts), r.log_price) for r in found}
    assert len(got) == len(found) and got == want
    for r in found:
        assert (r.deviation_pct is None) == (r.log_price is None)
        assert r.log_price is None or math.isclose(r.deviation_pct, 100 * (r.price / r.log_price - 1), abs_tol=1e-9)
