"""Tick validation: blank values, price parsing, the sign rule and reject reasons.

All steps are column expressions on the raw tick rows, so Spark fuses them
with the scan in one code-generated stage and no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.prices import (
    REASON_BLANK,
    REASON_NON_POSITIVE,
    REASON_UNPARSEABLE,
    is_blank,
    is_non_positive,
    is_nonblank,
    price_from_cast,
)


def nonblank_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose value is present and has a character above U+0020."""
    return ticks.where(is_nonblank("value"))


def dead_letter_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose value is null or blank, unchanged: the dead-letter rows."""
    return ticks.where(is_blank("value"))


def with_price(ticks: DataFrame) -> DataFrame:
    """Add ``price``: the parsed value, null when blank or unparseable.

    The cast is computed once per row by a one-element ``inline`` generator.
    As a plain column, Catalyst would copy the parse expression into every
    filter pushed below it, and the cast would run several times per row.
    """
    cols = ticks.columns
    once = ticks.select("*", F.inline(F.array(F.struct(F.col("value").try_cast("double").alias("_cast")))))
    return once.select(*cols, price_from_cast("value", "_cast").alias("price"))


def parsed_prices(ticks: DataFrame) -> DataFrame:
    """Ticks whose value parses as a price, any sign, with ``price`` added."""
    return with_price(ticks).where(F.col("price").isNotNull())


def positive_prices(ticks: DataFrame) -> DataFrame:
    """Parsed ticks whose price is not at or below zero (NaN and +Infinity stay).

    ``price <= 0`` is null for a null price and false for NaN, so one
    predicate keeps exactly the positive, NaN and +Infinity prices.
    """
    return with_price(ticks).where(~(F.col("price") <= F.lit(0.0)))


def reject_reason(value: str = "value", price: str = "price"):
    """'blank', 'unparseable', 'non_positive', or null for a valid tick."""
    return (
        F.when(is_blank(value), F.lit(REASON_BLANK))
        .when(F.col(price).isNull(), F.lit(REASON_UNPARSEABLE))
        .when(is_non_positive(price), F.lit(REASON_NON_POSITIVE))
    )


def rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Every tick refused before windowing, with its one reason."""
    cols = ticks.columns
    return (
        with_price(ticks)
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*cols, "reason")
    )


def reject_counts(ticks: DataFrame) -> DataFrame:
    """Rejected ticks per reason; all three reasons appear, 0 when none.

    One global aggregate with a conditional count per reason (partial
    aggregation per partition, a single tiny final row), then unpivoted.
    """
    r = rejected_ticks(ticks)
    wide = r.agg(
        *[F.count_if(F.col("reason") == F.lit(x)).alias(x) for x in (REASON_BLANK, REASON_UNPARSEABLE, REASON_NON_POSITIVE)]
    )
    return wide.select(
        F.expr(
            f"stack(3, '{REASON_BLANK}', `{REASON_BLANK}`, '{REASON_UNPARSEABLE}', `{REASON_UNPARSEABLE}`, "
            f"'{REASON_NON_POSITIVE}', `{REASON_NON_POSITIVE}`) AS (reason, ticks)"
        )
    ).select("reason", F.col("ticks").cast("long").alias("ticks"))
