"""Random tick sets against the one-tick-at-a-time model, under random partitioning."""

from __future__ import annotations

import random

import pytest

import model
from tickfold.operators.clean import parsed_prices
from tickfold.plans import monitoring, running, shipped
from tickfold.sources.ticks import RAW_TICK_SCHEMA

BASE_US = 1_900_000_000_000_000  # a time in 2030, in microseconds
VALUES = ["1", "2", "2", "3.5", "NaN", "Infinity", "-Infinity", "0", "-0.0", "-2", "abc", " ", None, "1e-400",
          "0.0000004", "0.0000005", "7.25", "+3", "9d"]


def _random_ticks(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows, t, seq = [], 0, 0
    for _ in range(n):
        seq += rnd.randint(1, 5)
        t += rnd.choice([0, 0, 500_000, 3_000_000, 20_000_000])  # equal times happen
        jitter = rnd.choice([0, 0, 0, -30_000_000, -150_000_000, -3_600_000_000, 45_000_000])
        key = rnd.choice(["A", "A", "A", "B", "a", "", None])
        rows.append((seq, key, rnd.choice(VALUES), BASE_US + t + jitter))
    return rows


def _frame(spark, rows, parts):
    from datetime import datetime, timezone

    data = [(s, k, v, datetime.fromtimestamp(us / 1e6, tz=timezone.utc)) for s, k, v, us in rows]
    return spark.createDataFrame(data, RAW_TICK_SCHEMA).repartition(parts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_ticks_match_the_model(spark, seed):
    rows = _random_ticks(seed)
    t = _frame(spark, rows, parts=seed + 2)

    for by_key in (False, True):
        m = model.run(rows, by_key=by_key)
        by = ("key",) if by_key else ()
        got = {(getattr(r, "series", None), r.key, r.value) for r in shipped.final_bars(t, by=by).collect()}
        want = {(s, model.label(w), model.encode(b.tuple())) for (s, w), b in m.bars.items() if (s, w) in m.closed}
        assert got == want
        late = {r.seq for r in monitoring.late_ticks(t, by=by).collect()}
        assert late == {s for s, *_ in m.late}

    m = model.run(rows, running=True)
    got = {r.seq: (r.value, r.new_high, r.new_low) for r in running.running_bars(t).collect()}
    assert got == {s: (model.encode(b), hi, lo) for s, _, w, b, hi, lo in m.updates}
    late = {(r.seq, model.micros(r.stream_time)) for r in monitoring.late_ticks(t, parsed_prices).collect()}
    assert late == {(s, c) for s, _, _, c in m.late}
