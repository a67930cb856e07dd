"""Each job against its DuckDB reference SQL, on whole tables."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pytest
from conftest import data_dir

from tickfold.plans import catalog
from tickfold.plans.reference_sql import duckdb_checks

JOBS = {
    "raw_ticks": catalog.raw_ticks,
    "nonblank_ticks": catalog.nonblank_ticks,
    "dead_letter_ticks": catalog.dead_letter_ticks,
    "parsed_prices": catalog.parsed_prices_table,
    "positive_prices": catalog.positive_prices_table,
    "rejected_ticks": catalog.rejected_ticks,
    "reject_counts": catalog.reject_counts,
    "ohlc_bars": catalog.ohlc_bars,
    "late_ticks": catalog.late_ticks,
    "running_late_ticks": catalog.running_late_ticks,
    "symbol_late_ticks": catalog.symbol_late_ticks,
    "final_bars": catalog.final_bars,
    "hourly_bars": catalog.hourly_bars,
    "final_bar_table": catalog.final_bar_table,
    "final_bars_by_symbol": catalog.final_bars_by_symbol,
    "pending_bars": catalog.pending_bars,
    "retained_bars": catalog.retained_bars,
    "late_tick_counts": catalog.late_tick_counts,
    "tick_outcomes": catalog.tick_outcomes,
    "tick_outcome_counts": catalog.tick_outcome_counts,
    "symbol_tick_outcomes": catalog.symbol_tick_outcomes,
    "symbol_tick_outcome_counts": catalog.symbol_tick_outcome_counts,
    "running_bars": catalog.running_bars,
    "running_bars_hourly": catalog.running_bars_hourly,
    "symbol_running_bars": catalog.symbol_running_bars,
    "new_extreme_ticks": catalog.new_extreme_ticks,
    "running_bars_by_symbol": catalog.running_bars_by_symbol,
    "latest_running_bars": catalog.latest_running_bars,
    "decoded_bars": catalog.decoded_bars,
    "reencoded_bars": catalog.reencoded_bars,
    "compacted_bar_changelog": catalog.compacted_bar_changelog,
    "bar_store_upsert": catalog.bar_store_upsert,
    "published_bar_audit": catalog.published_bar_audit,
    "feed_final_bars": catalog.feed_final_bars,
    "feed_final_bars_by_symbol": catalog.feed_final_bars_by_symbol,
    "feed_running_bars": catalog.feed_running_bars,
    "feed_late_ticks": catalog.feed_late_ticks,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (v, math.copysign(1.0, v))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone().replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def db(request):
    base = data_dir(request.param)
    con = duckdb.connect()
    for t in ("tick_log", "feed_records", "bar_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, db, name):
    base, con = db
    df = JOBS[name](spark, base)
    want = con.execute(duckdb_checks()[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)


def test_feed_ticks_one_row_per_record_in_arrival_order(spark, db):
    base, con = db
    rows = catalog.feed_ticks(spark, base).collect()
    want = con.execute(
        'SELECT DISTINCT topic, "partition", "offset", decode(key), decode(value), "timestamp" FROM feed_records'
    ).fetchall()
    got = [(r.topic, r.partition, r.offset, r.key, r.value, r.ts) for r in rows]
    assert _rows(got) == _rows(want)
    seqs = [r.seq for r in rows]
    assert len(set(seqs)) == len(seqs)
    by_seq = [(r.topic, r.partition, r.offset) for r in sorted(rows, key=lambda r: r.seq)]
    by_arrival = [(r.topic, r.partition, r.offset) for r in sorted(rows, key=lambda r: (r.ts, r.partition, r.offset, r.topic))]
    assert by_seq == by_arrival
