"""Plan checks: the batch jobs stay on the JVM and never scan a series in one task.

For each job the physical plan (adaptive execution off, so the whole static
plan is visible) is walked node by node:

* no Python or pandas evaluation node: every step is a built-in expression;
* no window function without a partition key over a raw input table: a
  running value over the ticks must go through the blocked scan, so a hot
  series is spread over many tasks;
* no Cartesian product.
"""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from conftest import data_dir

from tickfold.operators.clean import parsed_prices, positive_prices
from tickfold.plans import  running
from tickfold.plans.feed import feed_ticks
from tickfold.sources.ticks import  read_tick_log

RAW_TABLES = ("tick_log.parquet", "feed_records.parquet", "bar_records.parquet")


def _ticks(spark, base):
    return read_tick_log(spark, f"{base}/tick_log.parquet")


@contextmanager
def _static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _children(node):
    out = []
    for seq in (node.children(), node.subqueries()):
        for i in range(seq.size()):
            out.append(seq.apply(i))
    return out


def _reads_raw_table(node) -> bool:
    stack = [node]
    while stack:
        n = stack.pop()
        if n.getClass().getSimpleName() == "FileSourceScanExec":
            paths = n.relation().location().rootPaths().toString()
            if any(t in paths for t in RAW_TABLES):
                return True
        stack.extend(_children(n))
    return False


def _problems(plan) -> list[str]:
    found = []
    stack = [plan]
    while stack:
        n = stack.pop()
        kind = n.getClass().getSimpleName()
        if "Python" in kind or "Pandas" in kind:
            found.append(f"python node {kind}")
        if kind == "CartesianProductExec":
            found.append("cartesian product")
        if kind == "WindowExec" and n.partitionSpec().isEmpty() and _reads_raw_table(n):
            found.append("unpartitioned window over an input table")
        stack.extend(_children(n))
    return found


def test_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    with _static_plans(spark):
        t = _ticks(spark, base)
        bad = t.withColumn("m", F.max("ts").over(Window.orderBy("seq")))
        assert _problems(bad._jdf.queryExecution().executedPlan()) == [
            "unpartitioned window over an input table"
        ]


def test_check_sees_a_python_udf(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    with _static_plans(spark):
        t = _ticks(spark, base)
        doubled = F.udf(lambda s: s * 2 if s is not None else None, "long")
        bad = t.select(doubled("seq").alias("s2"))
        problems = _problems(bad._jdf.queryExecution().executedPlan())
        assert problems and all(p.startswith("python node") for p in problems)
