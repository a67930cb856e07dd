"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target share of all words, and its documents an expected
number of copies that adds up to the target. Whole copies are certain. What is
left of each expectation is an inclusion chance, and the documents that get the
extra copy are those with the smallest Pareto rank: the odds of a random number
divided by the odds of the document's chance. The cut in that order lies where
the source's words reach its target, so the sample has a fixed size although
the chances differ.

No source is ever sorted. The words are summed in bins of the rank, then in
finer bins around the cut, which places the cut between two of 2^24 steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.operators.joins import join_by_size, materialize

# No document is taken more often than this.
MOST_COPIES = 3

WORD = r"[^\x20\x09-\x0D]+"

# Steps of the rank in the first and in the second search for a source's cut.
COARSE, FINE = 2**12, 2**24


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(rows: DataFrame, by: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``share``: ``amount`` shared by ``weight``, where no share exceeds its ``room``.

    What a full row cannot take goes to the others by weight. Rows fill up in
    the order of room per weight, so the full ones are a prefix of that order
    and running sums find where it ends. ``amount`` is one value per group
    ``by``; equal rows get equal shares.
    """
    order = Window.partitionBy(*by).orderBy(F.col("room") / F.col("weight"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by)
    left = amount - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = left / weight
    rows = rows.withColumn("__level", level)
    open_level = F.max(F.when(F.col("__level") * F.col("weight") <= F.col("room"), F.col("__level"))).over(group)
    share = F.least(F.col("room"), F.coalesce(open_level * F.col("weight"), F.col("room")))
    return rows.withColumn("share", share).drop("__level")


def _cuts(ranks: DataFrame, aims: DataFrame, step: str) -> DataFrame:
    """Per source, the first ``step`` at which the summed words reach ``aim``, and what is still open there."""
    sums = ranks.groupBy("source", step).agg(F.sum("size").alias("words")).join(F.broadcast(aims), "source")
    running = F.sum("words").over(Window.partitionBy("source").orderBy(step))
    reached = sums.withColumn("open", F.col("aim") - running + F.col("words")).where("open > 0")
    return reached.groupBy("source").agg(F.max_by(F.struct(step, "open", "words"), step).alias("cut")).select("source", "cut.*")


def mix_sources(
    documents: DataFrame, keep: list[str], preference: Column | None = None, most: int = MOST_COPIES, seed: int = 42
) -> DataFrame:
    """Each row's ``keep`` columns, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Sources in code-point order weigh 1, 2, 3, 1, 2, ...; null is a source of
    its own and comes last. A target stops at ``most`` times its source's size.
    ``preference`` (above 0; by default the fourth root of the size, so long
    texts are somewhat favoured) sets how expected copies differ within a
    source. The random numbers come from a hash of id and text: reruns agree,
    and repeated rows share their fate. Documents without words take no room,
    and are taken like the others of their preference. No row is dropped.
    """
    size = word_count(F.col("text"))
    liking = F.lit(2) * F.log2(F.greatest("__size", F.lit(1))) if preference is None else F.lit(8) * F.log2("__liking")
    rows = documents.select(
        *keep,
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("__source"),
        size.alias("__size"),
        (F.lit(1.0) if preference is None else preference).alias("__liking"),
        ((F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52).alias("__random"),
    ).withColumn("__step", F.round(liking).cast("int"))

    slim = materialize(
        rows.select(*(F.col(f"__{c}").alias(c) for c in ("source", "size", "step", "random"))), "mix-sizes"
    )
    levels = slim.groupBy("source", "step").agg(F.sum("size").alias("words"))
    sources = levels.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source")) - 1
    sources = sources.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("room"), (place % 3 + 1).cast("double").alias("weight")
    )
    total = F.sum("source_size").over(Window.partitionBy())
    sources = share_out(sources, [], total).select("source", "source_size", F.col("share").alias("target"))

    levels = levels.join(sources, "source").where("words > 0")
    levels = levels.withColumn("room", F.col("words") * float(most)).withColumn(
        "weight", F.col("words") * F.pow(F.lit(2.0), F.col("step") / 8)
    )
    expected = F.round(F.col("share") / F.col("words"), 9)
    levels = share_out(levels, ["source"], F.col("target")).select(
        "source", "step", "words", expected.alias("expected"), F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("chance")
    )
    levels = materialize(levels, "mix-levels")

    def ranked(df: DataFrame, random: str) -> DataFrame:
        odds = F.col(random) / (1 - F.col(random)) * (1 - F.col("chance")) / F.col("chance")
        rank = F.when(F.col("chance") > 0, odds / (1 + odds))
        return df.withColumn("fine", F.floor(rank * FINE)).withColumn("coarse", F.floor(F.col("fine") / (FINE // COARSE)))

    ranks = ranked(join_by_size(slim, levels, ["source", "step"]), "random").where("chance > 0")
    aims = levels.groupBy("source").agg(F.sum(F.col("chance") * F.col("words")).alias("aim"))
    coarse = materialize(_cuts(ranks, aims, "coarse"), "mix-cuts")
    near = ranks.join(F.broadcast(coarse.select("source", "coarse")), ["source", "coarse"])
    cuts = _cuts(near, coarse.select("source", F.col("open").alias("aim")), "fine")
    # The step that crosses the target belongs to the sample if that comes nearer to it.
    cuts = cuts.select("source", (F.col("fine") + (F.col("open") * 2 > F.col("words")).cast("int")).alias("cut"))

    totals = sources.join(cuts, "source", "left")
    result = join_by_size(rows.withColumnsRenamed({"__source": "source_key"}), totals.withColumnRenamed("source", "source_key"), "source_key")
    levels = levels.select(F.col("source").alias("source_key"), F.col("step").alias("__step"), "whole", "chance")
    result = ranked(join_by_size(result, levels, ["source_key", "__step"], how="left"), "__random")
    copies = F.coalesce("whole", F.lit(0)) + F.coalesce((F.col("fine") < F.col("cut")).cast("int"), F.lit(0))
    return result.select(*keep, F.col("__size").alias("size"), "source_size", "target", copies.cast("long").alias("copies"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target in words."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
