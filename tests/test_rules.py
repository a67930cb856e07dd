"""Hand-built ticks for each rule: validation, fold, lateness, closing, encoding."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

import model
from tickfold.functions.bars import decode_bar, encode_bar, leading_bar, readable_bar, window_label
from tickfold.functions.prices import is_blank, parse_price
from tickfold.operators import clean
from tickfold.operators.scan import Running, running_extremes
from tickfold.plans import monitoring, running, shipped
from tickfold.sources.ticks import RAW_TICK_SCHEMA, raw_ticks

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ticks(spark, items, key="A"):
    """(seconds after T0, value) in arrival order -> raw tick rows."""
    rows = []
    for i, item in enumerate(items):
        sec, value = item[0], item[1]
        k = item[2] if len(item) > 2 else key
        rows.append((i + 1, k, value, T0 + timedelta(seconds=sec)))
    return spark.createDataFrame(rows, RAW_TICK_SCHEMA)


def bars_of(df):
    return {r.key: r.value for r in df.collect()}


def enc(*xs):
    return model.encode(xs)


# -- validation ---------------------------------------------------------------

PARSE_CASES = [
    (" 1.5 ", 1.5), ("+1.5", 1.5), ("1.5d", 1.5), ("1.5F", 1.5), (".5", 0.5), ("5.", 5.0),
    ("1e2", 100.0), ("0x1p3", 8.0), ("NaN", math.nan), ("Infinity", math.inf), ("1e400", math.inf),
    ("-Infinity", -math.inf), ("+NaN", math.nan), ("1e-400", 0.0), ("-0.0", -0.0), ("-3", -3.0),
    ("\x001.5\x0b", 1.5), ("4.9e-324", 5e-324),
    (" ", None), ("abc", None), ("1,5", None), ("1_000", None), ("0x10", None), ("nan", None),
    ("inf", None), ("INF", None), ("infinity", None), ("+inf", None), ("１２", None), ("1.2.3", None),
    ("", None), (" ", None), ("1 5", None), ("1.5 ", None), ("e5", None), (".", None),
]


def test_parse_grammar(spark):
    df = spark.createDataFrame([(v,) for v, _ in PARSE_CASES], "v string")
    got = [r.p for r in df.select(parse_price("v").alias("p")).collect()]
    for (v, want), p in zip(PARSE_CASES, got):
        if want is None:
            assert p is None, v
        elif math.isnan(want):
            assert p is not None and math.isnan(p), v
        else:
            assert p == want and math.copysign(1, p) == math.copysign(1, want), v
        assert (p is None) == (model.parse(v) is None), v


def test_blank_is_java_trim(spark):
    values = [None, "", " ", "\t\n", "\x00", "\x0b\r", " ", " x ", " "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(is_blank("v").alias("b")).collect()]
    assert got == [True, True, True, True, True, True, False, False, False]


def test_reasons_and_dead_letters(spark):
    t = ticks(spark, [(1, None), (2, "\t\n"), (3, "abc"), (4, "0"), (5, "-0.0"), (6, "1e-400"),
                      (7, "NaN"), (8, "Infinity"), (9, "-Infinity"), (10, " 2.5 ")])
    reasons = {r.seq: r.reason for r in clean.rejected_ticks(t).collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "unparseable", 4: "non_positive", 5: "non_positive",
                       6: "non_positive", 9: "non_positive"}
    assert sorted(r.seq for r in clean.dead_letter_ticks(t).collect()) == [1, 2]
    assert sorted(r.seq for r in clean.positive_prices(t).collect()) == [7, 8, 10]
    counts = {r.reason: r.ticks for r in clean.reject_counts(t).collect()}
    assert counts == {"blank": 2, "unparseable": 1, "non_positive": 4}
    empty = clean.reject_counts(ticks(spark, [(1, "5")]))
    assert {r.reason: r.ticks for r in empty.collect()} == {"blank": 0, "unparseable": 0, "non_positive": 0}


def test_invalid_record_time_fails(spark):
    rows = [(1, "A", "5", T0), (2, "A", "6", datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=timezone.utc))]
    df = raw_ticks(spark.createDataFrame(rows, RAW_TICK_SCHEMA))
    with pytest.raises(Exception, match="invalid record time"):
        df.collect()
    # The check also fires when a later filter would drop the row.
    with pytest.raises(Exception, match="invalid record time"):
        clean.positive_prices(raw_ticks(spark.createDataFrame(
            [(1, "A", "abc", datetime(1969, 1, 1, tzinfo=timezone.utc))], RAW_TICK_SCHEMA))).collect()


# -- fold -----------------------------------------------------------------------


@pytest.mark.parametrize(
    "prices,bar",
    [
        (["NaN", "5", "7"], (math.nan, math.nan, math.nan, 7.0)),
        (["5", "NaN", "7"], (5.0, 7.0, 5.0, 7.0)),
        (["5", "7", "NaN"], (5.0, 7.0, 5.0, math.nan)),
        (["5", "Infinity", "3"], (5.0, math.inf, 3.0, 3.0)),
    ],
)
def test_nan_and_infinity_in_a_window(spark, prices, bar):
    # One window, then a tick in the next minute to close it.
    t = ticks(spark, [(i + 1, p) for i, p in enumerate(prices)] + [(60, "1")])
    assert bars_of(shipped.final_bars(t)) == {"2024-01-01T00:00": enc(*bar)}


def test_open_and_close_follow_arrival_order(spark):
    # Arrival: ts 30 then ts 10; the first to arrive is the open.
    t = ticks(spark, [(30, "10"), (10, "12"), (60, "20"), (50, "99"), (55, "1"), (120, "30")])
    got = bars_of(shipped.final_bars(t))
    assert got == {"2024-01-01T00:00": enc(10, 12, 10, 12), "2024-01-01T00:01": enc(20, 20, 20, 20)}
    late = [r.seq for r in monitoring.late_ticks(t).orderBy("seq").collect()]
    assert late == [4, 5]


def test_resent_tick_is_folded_again(spark):
    t = ticks(spark, [(1, "5"), (2, "7"), (1, "5"), (60, "1")])
    assert bars_of(shipped.final_bars(t)) == {"2024-01-01T00:00": enc(5, 7, 5, 5)}


def test_window_edges_and_empty_minutes(spark):
    t = ticks(spark, [(59.999, "1"), (60, "2")])
    assert bars_of(shipped.final_bars(t)) == {"2024-01-01T00:00": enc(1, 1, 1, 1)}
    t = ticks(spark, [(10, "1"), (190, "2")])
    assert bars_of(shipped.final_bars(t)) == {"2024-01-01T00:00": enc(1, 1, 1, 1)}


def test_rejected_ticks_do_not_move_the_clock(spark):
    t = ticks(spark, [(10, "5"), (200, "-1"), (20, "6")])
    assert monitoring.late_ticks(t).count() == 0
    assert shipped.final_bars(t).count() == 0
    late = monitoring.late_ticks(t, clean.parsed_prices).collect()
    assert [r.seq for r in late] == [3]


def test_series_by_key(spark):
    t = ticks(spark, [(1, "1", "A"), (2, "2", "B"), (3, "3", None), (70, "4", "A"), (71, "5", "B"), (72, "6", None)])
    pooled = bars_of(shipped.final_bars(t))
    assert pooled == {"2024-01-01T00:00": enc(1, 3, 1, 3)}
    by = {(r.series, r.key): r.value for r in shipped.final_bars(t, by=("key",)).collect()}
    assert by == {("A", "2024-01-01T00:00"): enc(1, 1, 1, 1), ("B", "2024-01-01T00:00"): enc(2, 2, 2, 2),
                  (None, "2024-01-01T00:00"): enc(3, 3, 3, 3)}


def test_empty_key_and_null_key_are_different_series(spark):
    t = ticks(spark, [(1, "1", ""), (2, "2", None), (70, "3", "")])
    by = {(r.series, r.key) for r in shipped.final_bars(t, by=("key",)).collect()}
    assert by == {("", "2024-01-01T00:00")}
    pending = {(r.series, r.close) for r in shipped.pending_bars(t).collect()}
    assert pending == {("", 3.0), (None, 2.0)}


def test_retention(spark):
    t = ticks(spark, [(0, "1"), (7200, "2"), (90000, "3")])
    got = {(r.window_start.strftime("%H:%M"), r.is_open) for r in shipped.retained_bars(t).collect()}
    assert got == {("02:00", False), ("01:00", True)}


# -- running job ------------------------------------------------------------------


def test_running_smoke(spark):
    t = ticks(spark, [(1, "150.25"), (2, "151.30"), (3, "149.80"), (4, "152.00"), (60, "153.00")])
    rows = running.running_bars(t).orderBy("seq").collect()
    assert [(r.key, r.value) for r in rows] == [
        ("2024-01-01T00:00", "150.250000,150.250000,150.250000,150.250000"),
        ("2024-01-01T00:00", "150.250000,151.300000,150.250000,151.300000"),
        ("2024-01-01T00:00", "150.250000,151.300000,149.800000,149.800000"),
        ("2024-01-01T00:00", "150.250000,152.000000,149.800000,152.000000"),
        ("2024-01-01T00:01", "153.000000,153.000000,153.000000,153.000000"),
    ]
    assert [(r.new_high, r.new_low) for r in rows] == [(False, False), (True, False), (False, True), (True, False),
                                                      (False, False)]
    final = bars_of(shipped.final_bars(t))
    assert final == {"2024-01-01T00:00": "150.250000,152.000000,149.800000,152.000000"}


def test_running_signed_zeros_and_rounded_flags(spark):
    t = ticks(spark, [(1, "0.0"), (2, "-0.0"), (61, "-0.0"), (62, "0.0"), (121, "1.0000004"), (122, "1.0000003"),
                      (181, "5"), (182, "NaN"), (183, "5")])
    rows = {r.seq: r for r in running.running_bars(t).collect()}
    assert rows[2].value == "0.000000,0.000000,0.000000,-0.000000"
    assert rows[4].value == "-0.000000,-0.000000,-0.000000,0.000000"
    # 1.0000003 is above the high as held (1.000000), though below the unrounded 1.0000004.
    assert (rows[6].new_high, rows[6].new_low) == (True, False)
    assert rows[6].value == "1.000000,1.000000,1.000000,1.000000"
    assert (rows[8].new_high, rows[8].new_low) == (False, False)
    assert (rows[9].new_high, rows[9].new_low) == (False, False)


# -- encoding --------------------------------------------------------------------


def test_encoding(spark):
    df = spark.createDataFrame([(0.0078125, 5e-7, 4e-7, -0.0), (math.nan, math.inf, -math.inf, 1e20)], "o double, h double, l double, c double")
    got = [r.v for r in df.select(encode_bar("o", "h", "l", "c").alias("v")).collect()]
    assert got == ["0.007813,0.000001,0.000000,-0.000000", "NaN,Infinity,-Infinity,100000000000000000000.000000"]
    nulls = spark.createDataFrame([(None, 1.0, 1.0, 1.0)], "o double, h double, l double, c double")
    assert nulls.select(encode_bar("o", "h", "l", "c").alias("v")).first().v is None


DECODE_CASES = [
    (None, None, None),
    ("1,4,0.5,2", (1, 4, 0.5, 2), (1, 4, 0.5, 2)),
    ("1,4,0.5,2,,", (1, 4, 0.5, 2), (1, 4, 0.5, 2)),
    ("1,4,0.5,2,9", None, (1, 4, 0.5, 2)),
    (" 1 , 4,0.5,2", (1, 4, 0.5, 2), (1, 4, 0.5, 2)),
]


def test_decoding(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in DECODE_CASES], "v string")
    lenient = [r.b for r in df.select(decode_bar("v").alias("b")).collect()]
    strict = [r.b for r in df.where(readable_bar("v")).select(leading_bar("v").alias("b")).collect()]
    for (v, want_l, want_s), got_l, got_s in zip(DECODE_CASES, lenient, strict):
        assert (None if got_l is None else tuple(got_l)) == want_l, v
        assert (None if got_s is None else tuple(got_s)) == want_s, v
        assert model.decode(v) == (None if want_l is None else tuple(float(x) for x in want_l))
    for bad in ["1,4,0.5", "1,x,0.5,2", ""]:
        with pytest.raises(Exception, match="undecodable bar record"):
            spark.createDataFrame([(bad,)], "v string").where(readable_bar("v")).count()
    assert spark.createDataFrame([("1,x,0.5,2",)], "v string").select(decode_bar("v").alias("b")).first().b is None


def test_window_label_is_utc(spark):
    df = spark.createDataFrame([(datetime(2031, 3, 3, 23, 59, tzinfo=timezone.utc),)], "t timestamp")
    assert df.select(window_label("t").alias("k")).first().k == "2031-03-03T23:59"


# -- the blocked running scan ---------------------------------------------------------


def test_blocked_scan_matches_direct_running_values(spark):
    rnd = random.Random(7)
    rows = []
    seqs = rnd.sample(range(-3000, 3000), 900)
    for s in seqs:
        seg = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        rows.append((seg, s, rnd.choice([None, rnd.uniform(-5, 5)])))
    df = spark.createDataFrame(rows, "seg string, pos long, x double")
    specs = [Running("mx", "max", "x"), Running("mn", "min", "x")]
    for exclusive in (True, False):
        got = running_extremes(df, ["seg"], "pos", specs, exclusive=exclusive,
                               order_bits=14, block_bits=3, top_bits=4).collect()
        want = {}
        for seg in {r[0] for r in rows}:
            seen = []
            for _, pos, x in sorted((r for r in rows if r[0] == seg), key=lambda r: r[1]):
                pool = seen if exclusive else seen + [x]
                vals = [v for v in pool if v is not None]
                want[(seg, pos)] = (max(vals) if vals else None, min(vals) if vals else None)
                seen.append(x)
        assert {(r.seg, r.pos): (r.mx, r.mn) for r in got} == want


def test_running_values_do_not_depend_on_partitioning(spark):
    t = ticks(spark, [(i * 0.7, str(100 + (i * 37) % 11)) for i in range(400)])
    a = {r.seq: r.value for r in running.running_bars(t).collect()}
    b = {r.seq: r.value for r in running.running_bars(t.repartition(7)).collect()}
    assert a == b


def test_bar_table_appends_each_window_once(spark):
    import tempfile

    from tickfold.sources.sinks import append_new_rows

    path = tempfile.mkdtemp(prefix="tickfold-table-", dir="/tmp") + "/bars"
    first = ticks(spark, [(1, "5"), (61, "6"), (62, "7")])
    assert append_new_rows(shipped.final_bar_table(first), path, ["window_start"], "bar_date") == 1
    assert append_new_rows(shipped.final_bar_table(first), path, ["window_start"], "bar_date") == 0
    more = ticks(spark, [(1, "5"), (61, "6"), (62, "7"), (121, "8"), (86_401, "9")])
    assert append_new_rows(shipped.final_bar_table(more), path, ["window_start"], "bar_date") == 2
    table = spark.read.parquet(path)
    assert table.count() == 3
    assert table.select("bar_date").distinct().count() == 1


def test_jobs_that_write_their_result_remove_their_derived_tables(spark):
    import os

    from conftest import data_dir

    from tickfold.plans import catalog
    from tickfold.session import checkpoint_root

    root = f"{checkpoint_root(spark)}/tickfold".removeprefix("file:")
    # A folder this library did not make in this block must be left alone.
    keep = f"{root}/kept-by-someone-else"
    os.makedirs(keep, exist_ok=True)
    before = set(os.listdir(root))
    rows = catalog.final_bars(spark, data_dir("sf0.001")).count()
    added = set(os.listdir(root)) - before
    assert rows > 0
    assert len(added) == 1 and next(iter(added)).startswith("final_bars-")
    assert os.path.isdir(keep)
