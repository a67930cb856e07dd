"""Strict loading, named destinations and records that arrive out of order."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir

from tickfold.operators import joins
from tickfold.plans import catalog, shipped
from tickfold.sources.ticks import FEED_RECORD_SCHEMA, read_tick_log
from tickfold.streaming import fold_stream, record_streams

T0 = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)


def test_named_destinations(spark, tmp_path):
    base = data_dir("sf0.001")
    first = catalog.final_bar_table(spark, base, f"{tmp_path}/table").count()
    assert first > 0
    assert catalog.final_bar_table(spark, base, f"{tmp_path}/table").count() == first
    catalog.feed_final_bars(spark, base, f"{tmp_path}/bars", f"{tmp_path}/dead")
    dead = spark.read.parquet(f"{tmp_path}/dead")
    assert dead.columns == [f.name for f in FEED_RECORD_SCHEMA]
    assert dead.count() == catalog.feed_ticks(spark, base).where("value is null or value rlike '^[\\\\x00-\\\\x20]*$'").count()
    assert spark.read.parquet(f"{tmp_path}/bars").count() > 0


def test_feed_stream_keeps_new_records_of_a_slow_partition(spark, tmp_path):
    def record(partition, offset, second, price):
        value = None if price is None else str(price).encode()
        return (b"K", value, "t", partition, offset, T0 + timedelta(seconds=second), 0)

    chunks = [
        [record(0, 0, 1, 5), record(0, 1, 30, 6)],
        [record(1, 0, 10, 99), record(0, 1, 30, 6), record(1, 1, 11, None)],
        [record(0, 3, 61, 7), record(0, 0, 1, 5)],
        [record(0, 2, 125, 8)],
    ]
    sent = []

    def start():
        source = record_streams.record_stream(spark, f"{tmp_path}/in", FEED_RECORD_SCHEMA)
        return record_streams.start_feed_bar_stream(
            source,
            checkpoint=f"{tmp_path}/state",
            output=f"{tmp_path}/bars",
            dead_letters=f"{tmp_path}/dead",
            by=("key",),
            publish=lambda bars: sent.extend(bars.collect()),
            publish_dead_letters=lambda dead: sent.extend(dead.collect()),
        )

    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, FEED_RECORD_SCHEMA).write.parquet(f"{tmp_path}/in/chunk={i}")
        start().awaitTermination()
    bars = fold_stream.read_final_bars(spark, f"{tmp_path}/bars", by=("key",)).orderBy("key").collect()
    assert [(r.series, r.value) for r in bars] == [
        ("K", "5.000000,99.000000,5.000000,99.000000"),
        ("K", "7.000000,7.000000,7.000000,7.000000"),
    ]
    dead = spark.read.schema(FEED_RECORD_SCHEMA).parquet(f"{tmp_path}/dead").collect()
    assert [(r.partition, r.offset, bytes(r.key)) for r in dead] == [(1, 1, b"K")]
    assert len(sent) == 3


def test_missing_state_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        fold_stream.read_batch_state(spark, f"{tmp_path}/state", 3, fold_stream.state_schema(()))


def test_shuffle_join_spreads_a_window_and_keeps_the_bars(spark, monkeypatch):
    ticks = read_tick_log(spark, f"{data_dir('sf0.001')}/tick_log.parquet")
    expected = sorted(shipped.final_bars(ticks, by=("key",)).collect(), key=str)
    real = joins.join_by_size
    for module in ("tickfold.plans.shipped", "tickfold.operators.lateness"):
        monkeypatch.setattr(f"{module}.join_by_size", lambda *a, **k: real(*a, **k, max_bytes=0))
    spread = shipped.final_bars(ticks, by=("key",))
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan
    assert sorted(spread.collect(), key=str) == expected
