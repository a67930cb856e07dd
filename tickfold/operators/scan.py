"""Running maxima and minima in a total order, without a hot partition.

A running aggregate over a series ordered by seq ("largest ts of the earlier
ticks", "high so far") is a prefix scan. A plain window function partitioned
by series would put a whole series into one task, and one series may hold a
third of all rows. Instead positions are cut into blocks of at most
``2**block_bits`` consecutive positions:

* inside a block, a window function partitioned by (series, block) gives the
  running value; a block holds at most ``2**block_bits`` rows because the
  positions are unique within a series;
* each block is reduced to one row, and the same scan, one level up, gives
  the value of all earlier blocks of the series;
* the two are combined with ``greatest`` / ``least``.

Each level divides the position range by ``2**block_bits``. The per-block
table is tiny next to the input; it is written once, and its actual position
range decides whether another level is needed or whether one window
partition per series (at most ``2**top_bits`` rows) finishes the scan. The
join back to the rows reuses the partitioning of the block-level window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.joins import materialize

BLOCK_BITS = 12
# One series among many has few of any 4,096 positions of a log, so its blocks are
# longer; else there would be nearly as many blocks as rows. A block still holds at most 2^18 rows.
SERIES_BLOCK_BITS = 18
# A level whose position range fits in this many bits is scanned directly,
# one window partition per series: at most about a million rows per task
# (for per-window tables, two years of one-minute windows).
TOP_BITS = 20

_AGG = {"max": F.max, "min": F.min}
_COMBINE = {"max": F.greatest, "min": F.least}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` is ``kind`` ('max' or 'min') of ``column``."""

    out: str
    kind: str
    column: str


def running_extremes(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    specs: Sequence[Running],
    *,
    exclusive: bool,
    order_bits: int = 64,
    block_bits: int = BLOCK_BITS,
    top_bits: int = TOP_BITS,
) -> DataFrame:
    """Add running max/min columns over rows of each ``by`` group in ``order``.

    ``order`` must be a non-null long, unique within a group. ``by`` columns
    must be non-null (wrap nullable keys first). With ``exclusive`` the value
    covers the earlier rows only (null for the first row); otherwise it
    includes the row itself. Nulls in the aggregated columns are ignored.
    """
    for s in specs:
        if s.kind not in _AGG:
            raise ValueError(f"unsupported running aggregate {s.kind!r}")
    return _scan(df, list(by), order, list(specs), exclusive, order_bits, block_bits, top_bits, 0)


def position_bits(df: DataFrame, pos: str) -> int:
    """Bits spanned by the positions present in a (small, written) table."""
    lo, hi = df.agg(F.min(pos), F.max(pos)).first()
    return 0 if lo is None else int(hi - lo).bit_length()


def _scan(df, by, pos, specs, exclusive, bits_left, block_bits, top_bits, depth):
    end = -1 if exclusive else Window.currentRow
    if bits_left <= top_bits:
        w = Window.partitionBy(*by).orderBy(pos).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[_AGG[s.kind](s.column).over(w).alias(s.out) for s in specs])

    blk = f"_blk{depth}"
    d = df.withColumn(blk, F.shiftright(F.col(pos), block_bits))
    w = Window.partitionBy(*by, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, end)
    local = d.select("*", *[_AGG[s.kind](s.column).over(w).alias(f"_in{depth}_{s.out}") for s in specs])

    # One row per block: tiny next to the rows. Written once, so the levels
    # above read it instead of aggregating the input again in each branch.
    totals = materialize(
        d.groupBy(*by, blk).agg(*[_AGG[s.kind](s.column).alias(f"_tot{depth}_{s.out}") for s in specs])
    )
    up = [Running(f"_pre{depth}_{s.out}", s.kind, f"_tot{depth}_{s.out}") for s in specs]
    earlier = _scan(totals, by, blk, up, True, position_bits(totals, blk), block_bits, top_bits, depth + 1)
    earlier = earlier.select(*by, blk, *[u.out for u in up])

    joined = local.join(earlier, on=[*by, blk], how="left")
    return joined.select(
        *[c for c in df.columns],
        *[
            _COMBINE[s.kind](F.col(f"_in{depth}_{s.out}"), F.col(f"_pre{depth}_{s.out}")).alias(s.out)
            for s in specs
        ],
    )
