"""Crashes between output and progress, upserted bar tables, pruned passes and small stream state. All ticks are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from model import is_blank
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickfold.operators import clean
from tickfold.plans import catalog, shipped
from tickfold.sources.sinks import upsert_rows
from tickfold.sources.ticks import FEED_RECORD_SCHEMA, RAW_TICK_SCHEMA, read_tick_log
from tickfold.streaming import delivery, fold_stream
from tickfold.streaming.record_streams import (
    merge_offsets,
    read_seen_offsets,
    record_stream,
    start_feed_bar_stream,
    unseen_records,
    write_seen_offsets,
)

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ticks(spark, items, first=1):
    rows = [(i + first, k, v, T0 + timedelta(seconds=s)) for i, (k, s, v) in enumerate(items)]
    return spark.createDataFrame(rows, RAW_TICK_SCHEMA)


def test_crashes_repeat_and_lose_nothing(spark, tmp_path):
    log = read_tick_log(spark, f"{data_dir('sf0.001')}/tick_log.parquet")
    parts = [log.where(c) for c in ("seq <= 900", "seq > 900 and seq <= 2500", "seq > 2500")]
    published, crashing = [], [True]

    def publish(records):
        published.extend(tuple(r) for r in records.collect())
        if crashing[0]:
            raise RuntimeError("made-up crash")

    def start():
        source = fold_stream.tick_stream(spark, f"{tmp_path}/in")
        return delivery.start_delivery_stream(source, checkpoint=f"{tmp_path}/ck", output=f"{tmp_path}/out", publish=publish)

    def read():
        return [tuple(r) for r in delivery.read_delivered(spark, f"{tmp_path}/ck", f"{tmp_path}/out").collect()]

    assert read() == []
    so_far = None
    for i, part in enumerate(parts):
        part.write.parquet(f"{tmp_path}/in/part={i}")
        before, crashing[0] = read(), True
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
        assert sorted(map(str, read())) == sorted(map(str, before))
        crashing[0] = False
        start().awaitTermination()
        so_far = part if so_far is None else so_far.unionByName(part)
        found = read()
        bars = sorted((key, value) for _, topic, key, value in found if topic == "bars")
        assert bars == sorted(tuple(r) for r in shipped.final_bars(so_far).collect())
        blank = sorted((r.seq, r.key, r.value) for r in so_far.collect() if is_blank(r.value))
        assert sorted(((s, k, v) for s, t, k, v in found if t == "dead_letters"), key=str) == sorted(blank, key=str)
        assert len({row[0] for row in found}) == len(found)
    assert len(published) > len(found)
    again = spark.createDataFrame(published, delivery.DELIVERED)
    assert sorted(map(str, (tuple(r) for r in delivery.without_repeats(again).collect()))) == sorted(map(str, found))


def test_bar_names_the_tick_that_closed_it(spark, tmp_path):
    items = [("A", 5, "1"), ("A", 70, "x"), ("A", 61, "2"), ("A", 30, "9"), ("A", 400, "3")]
    ticks(spark, items[:3]).write.parquet(f"{tmp_path}/in/a")
    for _ in range(2):
        source = fold_stream.tick_stream(spark, f"{tmp_path}/in")
        delivery.start_delivery_stream(source, checkpoint=f"{tmp_path}/ck", output=f"{tmp_path}/out").awaitTermination()
        ticks(spark, items[3:], 4).write.mode("overwrite").parquet(f"{tmp_path}/in/b")
    found = delivery.read_delivered(spark, f"{tmp_path}/ck", f"{tmp_path}/out").select("source_seq", "key").collect()
    assert sorted(map(tuple, found)) == [(3, "2024-01-01T00:00"), (5, "2024-01-01T00:01")]


def test_second_run_updates_changed_bars_only(spark, tmp_path):
    day = 86_400
    first = [("A", 5, "1"), (None, 6, "2"), ("A", day + 5, "3"), ("B", 2 * day, "4")]
    more = [("A", day + 9, "7"), (None, day + 70, "8")]
    ticks(spark, first).write.parquet(f"{tmp_path}/one/tick_log.parquet")
    ticks(spark, first + more).write.parquet(f"{tmp_path}/two/tick_log.parquet")
    ticks(spark, more[1:], 6).write.parquet(f"{tmp_path}/three/tick_log.parquet")

    def run(name):
        rows = catalog.running_bars_by_symbol(spark, f"{tmp_path}/{name}", f"{tmp_path}/bars").collect()
        files = {p.name for p in (tmp_path / "bars").glob("*/*.parquet")}
        return {(r.series, r.key): r.value for r in rows}, files

    before, old = run("one")
    after, new = run("two")
    assert after == before | {
        ("A", "2024-01-02T00:00"): "3.000000,7.000000,3.000000,7.000000",
        (None, "2024-01-02T00:01"): "8.000000,8.000000,8.000000,8.000000",
    }
    kept = {p.name for p in (tmp_path / "bars").glob("bar_date=2024-01-0[13]/*.parquet")}
    assert kept and kept <= old
    assert run("two") == (after, new)
    assert run("three") == (after, new)  # fewer ticks than stored: other windows stay


def test_no_ticks_make_an_empty_table(spark, tmp_path):
    ticks(spark, [("A", 5, "x")]).write.parquet(f"{tmp_path}/log/tick_log.parquet")
    for _ in range(2):
        found = catalog.running_bars_by_symbol(spark, f"{tmp_path}/log", f"{tmp_path}/bars")
        assert found.count() == 0 and found.columns == ["series", "key", "value"]


def test_upsert_takes_null_values(spark, tmp_path):
    schema = "id int, v string, w int, d int"
    upsert_rows(spark.createDataFrame([(1, "a", 1, 0), (None, "b", None, 0), (3, None, None, 1)], schema), f"{tmp_path}/t", ["id"], "d")
    upsert_rows(spark.createDataFrame([(1, None, 1, 0), (4, None, None, 2)], schema), f"{tmp_path}/t", ["id"], "d")
    found = spark.read.parquet(f"{tmp_path}/t").select("id", "v", "w", "d").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, None, 1, 0), (None, "b", None, 0), (3, None, None, 1), (4, None, None, 2)]))


def test_retained_bars_parse_recent_ticks_only(spark, tmp_path):
    day = 86_400
    old = ticks(spark, [("A", s, "1") for s in range(0, 3000, 30)])
    new = ticks(spark, [("A", 9 * day + 5, "2"), ("A", 9 * day + 65, "3"), ("A", 10 * day, " ")], 1000)
    old.coalesce(1).write.parquet(f"{tmp_path}/log")
    new.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    log = read_tick_log(spark, f"{tmp_path}/log")
    # Counts every tick whose price is parsed.
    parsed, rule = [], clean.positive_prices

    def counted(rows):
        parsed.append(rows.count())
        return rule(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shipped, "positive_prices", counted)
        found = shipped.retained_bars(log).select(F.col("open")).collect()
    assert sorted(r.open for r in found) == [2.0, 3.0]
    assert parsed and max(parsed) <= 3


def test_offsets_read_without_gaps_are_one_range(spark):
    def records(offsets):
        return spark.createDataFrame([(b"K", b"1", "t", 0, o, T0, 0) for o in offsets], FEED_RECORD_SCHEMA)

    seen = spark.createDataFrame([], "topic string, partition int, first long, last long")
    seen = merge_offsets(seen, records(range(65_500, 65_600)))
    seen = merge_offsets(seen, records([65_601, *range(65_603, 65_700)]))
    assert sorted((r.first, r.last) for r in seen.select("first", "last").collect()) == [(65_500, 65_599), (65_601, 65_601), (65_603, 65_699)]
    assert sorted(r.offset for r in unseen_records(records([5, 65_500, 65_600, 65_601, 65_602, 65_700]), seen).collect()) == [5, 65_600, 65_602, 65_700]
    filled = merge_offsets(seen, records([65_600, 65_602]))
    assert [(r.first, r.last) for r in filled.select("first", "last").collect()] == [(65_500, 65_699)]
    closed = merge_offsets(seen, records([70_000]), closed_after=1000)
    assert sorted((r.first, r.last) for r in closed.select("first", "last").collect()) == [(65_500, 65_699), (70_000, 70_000)]


def test_offsets_of_a_compacted_topic_are_not_compared_in_pairs(spark):
    def records(items):
        rows = spark.createDataFrame(items, "partition int, offset long")
        return rows.selectExpr("cast('K' as binary) key", "cast('1' as binary) value", "'t' topic", "*", "timestamp_seconds(0) timestamp", "0 timestampType")

    # Offsets with gaps, beyond the end of one block of positions, and one long range.
    old = [(p, 128 * i) for p in (0, 1) for i in range(3000)] + [(2, i) for i in range(100, 400)]
    seen = merge_offsets(spark.createDataFrame([], "topic string, partition int, first long, last long"), records(old))
    new = [(0, 1), (0, 127), (0, 383_999), (1, 400_000), (2, 99), (2, 400), (2, 900_000), (3, 128)]
    found = unseen_records(records(old[::7] + new + new), seen)
    assert sorted((r.partition, r.offset) for r in found.collect()) == new
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert not [line for line in joins if "<=" in line or ">=" in line]


def test_offsets_read_before_are_not_written_again(spark, tmp_path):
    def records(offsets):
        return spark.createDataFrame([(b"K", b" ", "t", 0, o, T0, 0) for o in offsets], FEED_RECORD_SCHEMA)

    for k, offsets in enumerate([range(0, 600, 2), [*range(0, 600, 6), 601, 602], [602, 3, 601]]):
        records(offsets).write.parquet(f"{tmp_path}/in/part={k}")
        source = record_stream(spark, f"{tmp_path}/in", FEED_RECORD_SCHEMA)
        start_feed_bar_stream(source, checkpoint=f"{tmp_path}/ck", output=f"{tmp_path}/out", dead_letters=f"{tmp_path}/dead").awaitTermination()
    sizes = [spark.read.parquet(f"{tmp_path}/ck/seen_offsets/batch={k}").count() for k in range(3)]
    assert sizes == [300, 1, 1]
    dead = [r.offset for r in spark.read.parquet(f"{tmp_path}/dead").collect()]
    assert sorted(dead) == sorted([*range(0, 600, 2), 601, 602, 3])


def test_offsets_are_merged_now_and_then(spark, tmp_path):
    made = {}
    for batch in range(21):
        offsets = spark.range(10 * batch, 10 * batch + 10).selectExpr("'t' topic", "0 partition", "id offset")
        write_seen_offsets(read_seen_offsets(spark, str(tmp_path), batch), offsets, str(tmp_path), batch, made)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/batch=19").collect()] == [("t", 0, 0, 199)]
    assert sorted(r.last for r in read_seen_offsets(spark, str(tmp_path), 21).collect()) == [199, 209]


def test_state_of_other_series_is_not_written_again(spark, tmp_path):
    many = ticks(spark, [(f"S{i}", 5, "1") for i in range(500)])
    chunks = [many] + [ticks(spark, [("S7", 65 + 60 * k, "2"), (None, 5, "3")], 1000 + 10 * k) for k in range(3)]
    for k, chunk in enumerate(chunks):
        chunk.write.parquet(f"{tmp_path}/in/part={k}")
        source = fold_stream.tick_stream(spark, f"{tmp_path}/in")
        fold_stream.start_bar_stream(source, checkpoint=f"{tmp_path}/ck", output=f"{tmp_path}/out", by=("key",)).awaitTermination()
    sizes = [spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "ck/fold_state").glob("batch=*"))]
    assert sizes == [500, 2, 2, 2]
    bars = fold_stream.read_final_bars(spark, f"{tmp_path}/out", by=("key",)).collect()
    assert sorted(r.key for r in bars) == ["2024-01-01T00:00", "2024-01-01T00:01", "2024-01-01T00:02"]
