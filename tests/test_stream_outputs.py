"""Compacted stream outputs, series in partition order, topic records and the watermark stream."""

from __future__ import annotations

import os
from collections import defaultdict

import model
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickfold.plans import shipped
from tickfold.sources.ticks import FEED_RECORD_SCHEMA, RAW_TICK_COLUMNS, read_tick_log
from tickfold.streaming import fold_stream, record_streams, simple_streams
from tickfold.streaming.upserts import write_upserts


def test_upserts_stay_compact_and_replays_change_nothing(spark, tmp_path):
    out, made, want = f"{tmp_path}/table", {}, {}
    for batch in range(11):
        rows = [("all", str(batch)), (f"key{batch % 4}", f"v{batch}")]
        want.update(rows)
        changes = spark.createDataFrame(rows, "key string, value string")
        for _ in range(2 if batch in (2, 3, 5) else 1):  # some batches are replayed
            write_upserts(changes, out, batch, ["key"], "batch", made, every=3)
        assert {r.key: r.value for r in fold_stream.read_latest_bars(spark, out).collect()} == want
        assert len([f for f in os.listdir(out) if f.startswith("batch=")]) <= 4


def test_upserts_keep_deletions(spark, tmp_path):
    out, made = f"{tmp_path}/table", {}
    schema = "key string, offset long, value string, deleted boolean"
    for batch, row in enumerate([("a", 1, "x", False), ("a", 2, None, True), ("b", 3, "y", False), ("a", 1, "x", False)]):
        write_upserts(spark.createDataFrame([row], schema), out, batch, ["key"], "offset", made, every=2)
    assert [tuple(r) for r in record_streams.read_upserted_bars(spark, out).collect()] == [("b", "y")]


def _run(chunks, start, landing):
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(f"{landing}/chunk={i}")
        start().awaitTermination()


def test_series_keep_the_order_of_their_partition(spark, tmp_path):
    base = data_dir("sf0.001")
    records = spark.read.parquet(f"{base}/feed_records.parquet").select(*[f.name for f in FEED_RECORD_SCHEMA])
    middle = records.agg(F.median("offset")).first()[0]
    ahead = (F.col("offset") <= middle) | (F.col("partition") < 2)  # two partitions arrive whole before the others
    chunks = [records.where(ahead), records.where(~ahead | (F.col("offset") % 5 == 0))]

    def start():
        source = record_streams.record_stream(spark, f"{tmp_path}/in", FEED_RECORD_SCHEMA)
        return record_streams.start_feed_bar_stream(
            source, checkpoint=f"{tmp_path}/state", output=f"{tmp_path}/bars", dead_letters=f"{tmp_path}/dead",
            by=record_streams.BY_PARTITION,
        )

    _run(chunks, start, f"{tmp_path}/in")
    partitions = defaultdict(list)
    decoded = records.distinct().selectExpr(
        "topic", "partition", "offset", "string(key) as key", "string(value) as value", "unix_micros(timestamp) as us"
    )
    for r in decoded.collect():
        partitions[r.topic, r.partition].append((r.offset, r.key, r.value, r.us))
    want, blank = [], 0
    for (topic, partition), rows in partitions.items():
        m = model.run(rows, by_key=True)
        blank += len(m.dead_letters)
        want += [(topic, partition, s, model.label(w), model.encode(m.bars[s, w].tuple())) for s, w in m.closed]
    got = fold_stream.read_final_bars(spark, f"{tmp_path}/bars", by=record_streams.BY_PARTITION).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)

    sent = record_streams.read_topic_records(spark, f"{tmp_path}/bars", f"{tmp_path}/dead", "bars", "blank")
    assert {r["topic"]: r["count"] for r in sent.groupBy("topic").count().collect()} == {"bars": len(want), "blank": blank}
    assert dict(sent.dtypes) == {"topic": "string", "key": "binary", "value": "binary"}


def test_watermark_stream_equals_the_tick_rule_on_ordered_input(spark, tmp_path):
    ticks = read_tick_log(spark, f"{data_dir('sf0.001')}/tick_log.parquet")
    ordered = ticks.withColumn("seq", F.row_number().over(Window.orderBy("ts", "seq")).cast("long")).select(*RAW_TICK_COLUMNS)
    ordered.write.parquet(f"{tmp_path}/ordered")
    ordered = spark.read.parquet(f"{tmp_path}/ordered")

    def start():
        source = fold_stream.tick_stream(spark, f"{tmp_path}/in")
        return simple_streams.start_watermark_bar_stream(source, checkpoint=f"{tmp_path}/state", output=f"{tmp_path}/bars")

    _run([ordered.where("seq <= 2000"), ordered.where("seq > 2000")], start, f"{tmp_path}/in")
    got = spark.read.parquet(f"{tmp_path}/bars").select("key", "value").collect()
    want = shipped.final_bars(ordered).collect()
    assert len(want) > 0 and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_scan_of_retained_bars_skips_old_ticks(spark):
    plan = shipped.retained_bars(read_tick_log(spark, f"{data_dir('sf0.001')}/tick_log.parquet"))
    assert "GreaterThan(ts," in plan._jdf.queryExecution().executedPlan().toString()
