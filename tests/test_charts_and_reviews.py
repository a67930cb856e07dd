"""Chart series, restatement, grace periods, spikes and takeover against the one-tick-at-a-time model."""

from __future__ import annotations

import math
from collections import defaultdict

import model
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from tickfold.plans import catalog

MINUTE = 60_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    base = data_dir(request.param)
    t = pq.read_table(f"{base}/tick_log.parquet", columns=["seq", "key", "value", "ts"])
    columns = [t.column("seq"), t.column("key"), t.column("value"), t.column("ts").cast("int64")]
    return base, list(zip(*[c.to_pylist() for c in columns]))


def _valid(rows):
    """(seq, key, ts, price) of the shipped job's valid ticks, in order of arrival."""
    priced = ((s, k, t, None if model.is_blank(v) else model.parse(v)) for s, k, v, t in sorted(rows, key=lambda r: r[0]))
    return [r for r in priced if r[3] is not None and not r[3] <= 0]


def _fold(prices):
    bar = model.Bar.first(prices[0])
    for p in prices[1:]:
        bar.add(p)
    return bar.tuple()


def _text(*values):
    return tuple(repr(v) for v in values)


def _closed(rows):
    m = model.run(rows, by_key=True)
    series = defaultdict(dict)
    for s, w in m.closed:
        series[s][w] = m.bars[s, w].tuple()
    return series


def test_continuous_bars(spark, case):
    base, rows = case
    want = set()
    for s, bars in _closed(rows).items():
        last = None
        for w in range(min(bars), max(bars) + MINUTE, MINUTE):
            last = bars.get(w, (last[3],) * 4 if last else None)
            want.add(_text(s, w, *last, w not in bars))
    got = [_text(r[0], model.micros(r[1]), *r[2:]) for r in catalog.continuous_bars(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_timeframe_bars(spark, case):
    base, rows = case
    want = set()
    for s, bars in _closed(rows).items():
        for name, size in (("5m", 5 * MINUTE), ("1h", 60 * MINUTE), ("1d", 1440 * MINUTE)):
            groups = defaultdict(list)
            for w in sorted(bars):
                groups[w - w % size].append(bars[w])
            for w, held in groups.items():
                high = max((b[1] for b in held if not math.isnan(b[1])), default=math.nan)
                low = min((b[2] for b in held if not math.isnan(b[2])), default=math.nan)
                want.add(_text(s, name, w, held[0][0], high, low, held[-1][3], len(held)))
    got = [_text(r[0], r[1], model.micros(r[2]), *r[3:]) for r in catalog.timeframe_bars(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_restated_bars(spark, case):
    base, rows = case
    m = model.run(rows, by_key=True)
    late = {s for s, *_ in m.late}
    groups = defaultdict(list)
    for s, k, t, p in _valid(rows):
        groups[k, t - t % MINUTE].append((t, s, p))
    want = set()
    for (k, w), ticks in groups.items():
        bar = _fold([p for _, _, p in sorted(ticks, key=lambda x: x[:2])])
        published = model.encode(m.bars[k, w].tuple()) if (k, w) in m.closed else None
        want.add(_text(k, w, *bar, sum(s in late for _, s, _ in ticks), published, model.encode(bar) != published))
    got = [_text(r[0], model.micros(r[1]), *r[2:]) for r in catalog.restated_bars(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_grace_periods(spark, case):
    base, rows = case
    valid = _valid(rows)
    want = []
    for grace in (0, 1, 10, 60, 600, 3600, 86400):
        clock, late, whole, kept = -math.inf, 0, defaultdict(list), defaultdict(list)
        for _, _, t, p in valid:
            w = t - t % MINUTE
            whole[w].append(p)
            if w + MINUTE + grace * 1_000_000 <= clock:
                late += 1
            else:
                kept[w].append(p)
            clock = max(clock, t)
        wrong = sum(w not in kept or model.encode(_fold(kept[w])) != model.encode(_fold(whole[w])) for w in whole)
        want.append((grace, late, wrong))
    assert sorted(tuple(r) for r in catalog.grace_periods(spark, base).collect()) == want
    assert want[0][1] > 0


def test_grace_periods_of_an_empty_log(spark):
    from tickfold.plans.monitoring import GRACE_SECONDS, grace_periods
    from tickfold.sources.ticks import RAW_TICK_SCHEMA

    rows = grace_periods(spark.createDataFrame([], RAW_TICK_SCHEMA)).collect()
    assert sorted(tuple(r) for r in rows) == [(g, 0, 0) for g in GRACE_SECONDS]


def test_price_spikes(spark, case):
    base, rows = case
    groups = defaultdict(list)
    for s, k, t, p in _valid(rows):
        if k is not None and not math.isnan(p):
            groups[k, t // (60 * MINUTE)].append((p, s))
    want = set()
    for ticks in groups.values():
        median = sorted(ticks)[(len(ticks) - 1) // 2][0]
        want |= {(s, p, median) for p, s in ticks if p > 10 * median or 10 * p < median}
    got = [(r.seq, r.price, r.median_price) for r in catalog.price_spikes(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_takeover_bar_store(spark, case):
    base, rows = case
    newest = {}
    for key, value, offset in zip(*pq.read_table(f"{base}/bar_records.parquet", columns=["key", "value", "offset"]).to_pydict().values()):
        if key is not None and (key not in newest or offset > newest[key][0]):
            newest[key] = (offset, model.decode(value))
    store = {k: model.Bar(*bar) for k, (_, bar) in newest.items() if bar is not None}
    kept = {s for s, *_ in model.run(rows).kept}
    for s, _, t, p in _valid(rows):
        if s in kept:
            label = model.label(t - t % MINUTE)
            if label in store:
                store[label].add(p)
            else:
                store[label] = model.Bar.first(p)
    got = catalog.takeover_bar_store(spark, base).collect()
    assert len(got) == len(store)
    assert {r.key: r.value for r in got} == {k: model.encode(b.tuple()) for k, b in store.items()}
