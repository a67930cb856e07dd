"""Return correlations, chart indicators, versioned bars and the live price board against plain models."""

from __future__ import annotations

import math
from collections import defaultdict

import model
import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tickfold.plans import catalog, charts, indicators, returns, versions
from tickfold.session import scratch_path
from tickfold.sources.ticks import RAW_TICK_COLUMNS, read_tick_log
from tickfold.streaming import fold_stream, market_board

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    base = data_dir(request.param)
    t = pq.read_table(f"{base}/tick_log.parquet", columns=["seq", "key", "value", "ts"])
    columns = [t.column("seq"), t.column("key"), t.column("value"), t.column("ts").cast("int64")]
    valid = []
    for seq, key, value, ts in sorted(zip(*[c.to_pylist() for c in columns], strict=True)):
        price = None if model.is_blank(value) else model.parse(value)
        if price is not None and not price <= 0:
            valid.append((seq, key, price, ts))
    return base, valid


def same(a, b):
    return a is b is None or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a != a and b != b))


def smoothed(values):
    out, mean = [], None
    for i, v in enumerate(values):
        mean = None if i < 13 else sum(values[:14]) / 14 if i == 13 else (13 * mean + v) / 14
        out.append(mean)
    return out


def test_bar_indicators(spark, case):
    base, _ = case
    series = defaultdict(list)
    for r in charts.closed_bars(read_tick_log(spark, f"{base}/tick_log.parquet")).collect():
        if all(math.isfinite(p) for p in r[2:]):
            series[r.series].append(r)
    want = {}
    for name, bars in series.items():
        bars.sort(key=lambda r: r.window_start)
        closes, ema = [b.close for b in bars], bars[0].close
        ranges = [bars[0].high - bars[0].low] + [max(b.high, a.close) - min(b.low, a.close) for a, b in zip(bars, bars[1:])]
        moves = [b - a for a, b in zip(closes, closes[1:])]
        atr, ups, downs = smoothed(ranges), smoothed([max(m, 0) for m in moves]), smoothed([max(-m, 0) for m in moves])
        for i, b in enumerate(bars):
            ema = ema + (b.close - ema) * 2 / 21
            up, down = (ups[i - 1], downs[i - 1]) if i else (None, None)
            rsi = None if up is None or up + down == 0 else 100 * up / (up + down)
            sma = sum(closes[i - 19 : i + 1]) / 20 if i >= 19 else None
            want[name, b.window_start] = (b.close, sma, ema, atr[i], rsi)
    found = {(r.series, r.window_start): tuple(r[2:]) for r in catalog.bar_indicators(spark, base).collect()}
    assert found.keys() == want.keys() and any(w[4] is not None for w in want.values())
    assert not [k for k in want if not all(map(same, found[k], want[k]))]


def test_indicators_of_a_flat_and_an_empty_series(spark):
    schema = "series string, window_start timestamp, open double, high double, low double, close double"
    flat = spark.range(40).select(F.lit(None).cast("string").alias("series"), F.timestamp_seconds(F.col("id") * 60).alias("window_start"), *[F.lit(2.0).alias(p) for p in charts.PRICES])
    rows = indicators.bar_indicators(flat).orderBy("window_start").collect()
    assert len(rows) == 40 and rows[-1].rsi_14 is None and rows[-1].atr_14 == 0 and rows[-1].sma_20 == rows[-1].ema_20 == 2
    assert indicators.bar_indicators(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("tile", [128, 2])
def test_return_correlations(spark, tile):
    """Made-up closes: gaps, one infinite price, a series that never moves, one with a single common minute."""
    rng = np.random.default_rng(5)
    closes = {
        name: {m: float(p) for m, p in zip(range(start, start + 3000, step), np.exp(rng.normal(0, 0.01, 3000).cumsum()) * 50, strict=False)}
        for name, start, step in [("a", 0, 1), ("B", 700, 3), ("c", 100, 7), ("é", 2990, 1)]
    }
    closes["flat"] = {5: 3.0, 2500: 3.0}
    closes["short"] = {10: 1.0, 11: 2.0}
    closes["a"][1500] = math.inf
    closes["twice a"] = {m: 2 * p for m, p in closes["a"].items()}
    rows = [(s, m * 60, p) for s, of in closes.items() for m, p in of.items()]
    bars = spark.createDataFrame(rows, "series string, at long, close double")
    bars = bars.select("series", F.timestamp_seconds("at").alias("window_start"), *[F.col("close").alias(p) for p in charts.PRICES])

    changes = {}
    for name, of in closes.items():
        last, filled = None, {}
        for m in range(min(of), max(of) + 1):
            last = of.get(m, last)
            filled[m] = last
        pairs = [(m, filled[m - 1], p) for m, p in filled.items() if m - 1 in filled]
        changes[name] = {m: math.log(p) - math.log(q) for m, q, p in pairs if math.isfinite(p) and math.isfinite(q)}
    want = {}
    for a in changes:
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            if a < b and common:
                x, y = [changes[a][m] for m in common], [changes[b][m] for m in common]
                still = min(x) == max(x) or min(y) == max(y)
                want[a, b] = (len(common), None if still else float(np.corrcoef(x, y)[0, 1]))
    found = {(r[0], r[1]): (r[2], r[3]) for r in returns.return_correlations(bars, tile).collect()}
    assert found.keys() == want.keys() and found["a", "twice a"][1] == 1
    for pair, (minutes, correlation) in want.items():
        assert found[pair][0] == minutes
        assert (found[pair][1] is None) == (correlation is None)
        assert correlation is None or abs(found[pair][1] - correlation) <= 1e-6


def price_fold(ticks):
    prices = [p for _, _, p in sorted(ticks, key=lambda t: t[:2])]
    high = low = prices[0]
    for p in prices:
        high, low = (p if p > high else high), (p if p < low else low)
    return (prices[0], high, low, prices[-1])


def test_bar_versions(spark, case):
    base, valid = case
    clock, loads = 0, defaultdict(list)
    for seq, key, price, ts in valid:
        clock = max(clock, ts)
        loads[clock - clock % HOUR].append((key, ts - ts % MINUTE, (ts, seq, price)))
    held, history = defaultdict(list), defaultdict(list)
    for load in sorted(loads):
        for key, minute, tick in loads[load]:
            held[key, minute].append(tick)
        for bar in {(key, minute) for key, minute, _ in loads[load]}:
            now = price_fold(held[bar])
            if not history[bar] or repr(history[bar][-1][1]) != repr(now):
                history[bar].append((load, now))
    want = {}
    for (key, minute), made in history.items():
        for i, (load, prices) in enumerate(made):
            want[key, minute, load] = (repr(prices), made[i + 1][0] if i + 1 < len(made) else None)

    def read(rows):
        micros = model.micros
        return {
            (r.series, micros(r.window_start), micros(r.load_hour)): (repr(tuple(r[3:7])), r.replaced_hour and micros(r.replaced_hour))
            for r in rows
        }

    path = scratch_path(spark, "versions")
    rows = catalog.bar_versions(spark, base, path).collect()
    assert len(rows) == len(want) and read(rows) == want
    assert any(later for _, later in want.values()) or "odd" not in base
    # Loading everything again changes nothing.
    versions.merge_loads(versions.loaded_bars(read_tick_log(spark, f"{base}/tick_log.parquet")), path)
    assert read(versions.read_versions(spark, path).collect()) == want


def test_late_ticks_make_versions_and_touch_only_their_dates(spark):
    """Made-up ticks: one arrives two hours late and becomes the open, one changes nothing."""
    rows = [
        (1, "a", "5", 86_400 + 30), (2, "a", "6", 86_400 + 40), (3, "a", "7", 2 * 86_400),
        (4, "a", "4", 86_400 + 20), (5, "a", "5", 86_400 + 35), (6, "a", "8", 2 * 86_400 + 7_200), (7, "a", "9", 86_400 + 50),
    ]
    ticks = spark.createDataFrame(rows, "seq long, key string, value string, at long").withColumn("ts", F.timestamp_seconds("at"))
    loads, path = versions.loaded_bars(ticks).cache(), scratch_path(spark, "versions")
    hours = [r[0] for r in loads.select("load_hour").distinct().orderBy("load_hour").collect()]
    assert len(hours) == 3
    for hour in hours:
        versions.merge_loads(loads.where(F.col("load_hour") == hour), path)
    first = versions.read_versions(spark, path).where("window_start = timestamp_seconds(86400)").orderBy("load_hour").collect()
    assert [(r.open, r.high, r.low, r.close) for r in first] == [(5, 6, 5, 6), (4, 6, 4, 6), (4, 9, 4, 9)]
    assert [r.replaced_hour for r in first] == [*hours[1:], None]

    def files(day):
        found = spark.read.parquet(path).where(F.col("bar_date") == day).select(F.input_file_name()).distinct()
        return {r[0] for r in found.collect()}

    old, new = files("1970-01-02"), files("1970-01-03")
    late = spark.createDataFrame([(8, "b", "1", 3 * 86_400 - 60)], "seq long, key string, value string, at long")
    versions.merge_loads(versions.loaded_bars(late.withColumn("ts", F.timestamp_seconds("at"))), path)
    assert files("1970-01-02") == old and files("1970-01-03") != new


@pytest.mark.parametrize("cuts", [1, 7])
def test_market_board(spark, case, cuts):
    base, valid = case
    series = defaultdict(list)
    for seq, key, price, ts in valid:
        if key is not None and math.isfinite(price):
            series[key].append((ts, seq, price))
    since = max(max(t)[0] for t in series.values()) - DAY
    want = {}
    for key, ticks in series.items():
        recent, old = [p for t, _, p in ticks if t > since], [t for t in ticks if t[0] <= since]
        ago = max(old)[2] if old else None
        last = max(ticks)
        change = None if ago is None else 100 * (last[2] / ago - 1)
        want[key] = (last[0], last[2], max(recent, default=None), min(recent, default=None), ago, change)

    root = scratch_path(spark, "board")
    ticks = spark.read.parquet(f"{base}/tick_log.parquet").select(*RAW_TICK_COLUMNS)
    low, high = ticks.agg(F.min("seq"), F.max("seq")).first()
    for i in range(cuts):
        part = ticks.where(F.floor((F.col("seq") - low) * cuts / (high - low + 1)) == i)
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        source = fold_stream.tick_stream(spark, f"{root}/landing")
        market_board.start_market_board(source, checkpoint=f"{root}/ck", output=f"{root}/out", compact_every=3).awaitTermination()
    found = market_board.read_market_board(spark, f"{root}/ck", f"{root}/out").collect()
    assert len(found) == len(want) and {r.series for r in found} == want.keys()
    for r in found:
        assert (model.micros(r.last_ts), *r[2:6]) == want[r.series][:5] and same(r.change_pct, want[r.series][5])
