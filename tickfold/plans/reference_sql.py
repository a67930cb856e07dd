"""Reference SQL (DuckDB) for the table jobs, used to check the Spark plans.

Each constant states, in plain SQL over the input tables registered as views
(``tick_log``, ``feed_records``, ``bar_records``), what one job returns. The
SQL walks ticks in seq order with window functions over the whole series, a
single-machine formulation that the Spark plans avoid; agreeing results on
the same tables are the check.

Limits of the SQL side: DuckDB casts neither hexadecimal floats nor type
suffixes, so the suffix is stripped and hexadecimal prices are not covered.
"""

from __future__ import annotations

# Characters at or below U+0020 (Java's trim) and the price grammar.
_PAD = r"[\x00-\x20]"
_GRAMMAR = (
    _PAD + r"*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)" + _PAD + "*"
)


def _price(v: str) -> str:
    stripped = f"regexp_replace(regexp_replace({v}, '^{_PAD}+|{_PAD}+$', '', 'g'), '[fFdD]$', '')"
    return f"CASE WHEN regexp_full_match({v}, '{_GRAMMAR}') THEN TRY_CAST({stripped} AS DOUBLE) END"


def _blank(v: str) -> str:
    return f"({v} IS NULL OR NOT regexp_matches({v}, '[^\\x00-\\x20]'))"


def _enc6(x: str) -> str:
    """Six decimals, half up from the shortest decimal, Java spelling of NaN and infinities."""
    d6 = f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 6) AS DECIMAL(38,6))::VARCHAR"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"ELSE (CASE WHEN signbit({x}) AND NOT starts_with({d6}, '-') THEN '-' ELSE '' END) || {d6} END"
    )


def _bar_value(o="open", h="high", lo="low", c="close") -> str:
    return f"({_enc6(o)}) || ',' || ({_enc6(h)}) || ',' || ({_enc6(lo)}) || ',' || ({_enc6(c)})"


def _label(us: str) -> str:
    return f"strftime(make_timestamp({us}), '%Y-%m-%dT%H:%M')"


# Ticks with their price, reason and window (size in microseconds).
def _classified(source: str = "tick_log", size_us: int = 60_000_000) -> str:
    return f"""
classified AS (
  SELECT seq, key, value, ts, price,
         CASE WHEN {_blank('value')} THEN 'blank'
              WHEN price IS NULL THEN 'unparseable'
              WHEN price <= 0 THEN 'non_positive' END AS reason,
         epoch_us(ts) - epoch_us(ts) % {size_us} AS ws_us, 0 AS pool
  FROM (SELECT seq, key, value, ts, {_price('value')} AS price FROM {source})
)"""


def _judged(candidates: str, partition: str = "", size_us: int = 60_000_000) -> str:
    """Candidates with stream time and lateness, per series when partitioned."""
    part = f"PARTITION BY {partition}" if partition else ""
    return f"""
judged AS (
  SELECT *, ws_us + {size_us} <= epoch_us(stream_time) AS late
  FROM (SELECT *, max(ts) OVER ({part} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
        FROM classified WHERE {candidates})
)"""


_POSITIVE = "reason IS NULL"
_PARSED = "price IS NOT NULL"


def _folded(group: str, size_us: int) -> str:
    """Per-window fold of the kept ticks (open/close by seq, NaN and signed-zero rules)."""
    return f"""
kept AS (SELECT * FROM judged WHERE NOT coalesce(late, false)),
folded AS (
  SELECT {group}, ws_us, max(ts) AS max_ts,
         arg_min(price, seq) AS open, arg_max(price, seq) AS close,
         max(price) FILTER (WHERE NOT isnan(price)) AS hi,
         min(price) FILTER (WHERE NOT isnan(price)) AS lo,
         arg_min(price, seq) FILTER (WHERE price = 0) AS zero
  FROM kept GROUP BY {group}, ws_us
),
bars AS (
  SELECT *, CASE WHEN isnan(open) THEN 'NaN'::DOUBLE WHEN hi = 0 THEN zero ELSE hi END AS high,
            CASE WHEN isnan(open) THEN 'NaN'::DOUBLE WHEN lo = 0 THEN zero ELSE lo END AS low,
            ws_us + {size_us} <= epoch_us(max(max_ts) OVER (PARTITION BY {group})) AS closed
  FROM folded
)"""


def _final(size_us: int, group: str = "pool", candidates: str = _POSITIVE, partition: str = "") -> str:
    return (
        "WITH "
        + _classified(size_us=size_us).strip()
        + ","
        + _judged(candidates, partition, size_us)
        + ","
        + _folded(group, size_us)
    )


RAW_TICKS_SQL = "SELECT seq, key, value, ts FROM tick_log"

NONBLANK_TICKS_SQL = f"SELECT seq, key, value, ts FROM tick_log WHERE NOT {_blank('value')}"

DEAD_LETTER_TICKS_SQL = f"SELECT seq, key, value, ts FROM tick_log WHERE {_blank('value')}"

PARSED_PRICES_SQL = "WITH " + _classified().strip() + " SELECT seq, key, value, ts, price FROM classified WHERE price IS NOT NULL"

POSITIVE_PRICES_SQL = "WITH " + _classified().strip() + " SELECT seq, key, value, ts, price FROM classified WHERE reason IS NULL"

REJECTED_TICKS_SQL = "WITH " + _classified().strip() + " SELECT seq, key, value, ts, reason FROM classified WHERE reason IS NOT NULL"

REJECT_COUNTS_SQL = (
    "WITH " + _classified().strip() + """
SELECT r.reason, count(c.seq) AS ticks
FROM (VALUES ('blank'), ('unparseable'), ('non_positive')) r(reason)
LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason"""
)

OHLC_BARS_SQL = (
    "WITH " + _classified().strip() + """,
judged AS (SELECT *, false AS late FROM classified WHERE reason IS NULL),"""
    + _folded("pool", 60_000_000)
    + f"""
SELECT to_timestamp(ws_us // 1000000) AS window_start, open, high, low, close,
       {_label('ws_us')} AS key, {_bar_value()} AS value
FROM bars"""
)


def _late(candidates: str, partition: str = "", series: bool = False) -> str:
    cols = (
        "seq, key AS series, ts, price" if series else "seq, key, value, ts, price"
    )
    return (
        "WITH " + _classified().strip() + "," + _judged(candidates, partition)
        + f"\nSELECT {cols}, to_timestamp(ws_us // 1000000) AS window_start, stream_time FROM judged WHERE late"
    )


LATE_TICKS_SQL = _late(_POSITIVE)
RUNNING_LATE_TICKS_SQL = _late(_PARSED)
SYMBOL_LATE_TICKS_SQL = _late(_POSITIVE, partition="key", series=True)

FINAL_BARS_SQL = _final(60_000_000) + f"\nSELECT {_label('ws_us')} AS key, {_bar_value()} AS value FROM bars WHERE closed"

HOURLY_BARS_SQL = _final(3_600_000_000) + f"\nSELECT {_label('ws_us')} AS key, {_bar_value()} AS value FROM bars WHERE closed"

FINAL_BAR_TABLE_SQL = _final(60_000_000) + """
SELECT to_timestamp(ws_us // 1000000) AS window_start, to_timestamp((ws_us + 60000000) // 1000000) AS window_end,
       open, high, low, close, CAST(make_timestamp(ws_us) AS DATE) AS bar_date
FROM bars WHERE closed"""

FINAL_BARS_BY_SYMBOL_SQL = _final(60_000_000, group="key", partition="key") + f"""
SELECT key AS series, {_label('ws_us')} AS key, {_bar_value()} AS value FROM bars WHERE closed"""

PENDING_BARS_SQL = _final(60_000_000, group="key", partition="key") + """
SELECT key AS series, to_timestamp(ws_us // 1000000) AS window_start, open, high, low, close FROM bars WHERE NOT closed"""

RETAINED_BARS_SQL = _final(60_000_000) + """
SELECT to_timestamp(ws_us // 1000000) AS window_start, open, high, low, close, NOT closed AS is_open
FROM bars WHERE ws_us > epoch_us((SELECT max(max_ts) FROM bars)) - 86400000000"""

LATE_TICK_COUNTS_SQL = _final(60_000_000) + """
SELECT to_timestamp(j.ws_us // 1000000) AS window_start, count(*) AS late_ticks,
       bool_or(b.closed IS NOT NULL AND b.closed) AS has_bar
FROM judged j LEFT JOIN bars b ON b.ws_us = j.ws_us
WHERE j.late GROUP BY j.ws_us"""

_OUTCOMES = """
outcomes AS (
  SELECT seq, key, reason AS outcome, NULL::TIMESTAMPTZ AS window_start FROM classified WHERE reason IS NOT NULL
  UNION ALL
  SELECT seq, key, CASE WHEN late THEN 'late' ELSE 'accepted' END, to_timestamp(ws_us // 1000000) FROM judged
)"""

TICK_OUTCOMES_SQL = (
    "WITH " + _classified().strip() + "," + _judged(_POSITIVE) + "," + _OUTCOMES
    + "\nSELECT seq, outcome, window_start FROM outcomes"
)

TICK_OUTCOME_COUNTS_SQL = (
    "WITH " + _classified().strip() + "," + _judged(_POSITIVE) + "," + _OUTCOMES
    + "\nSELECT key, outcome, count(*) AS ticks FROM outcomes GROUP BY key, outcome"
)

SYMBOL_TICK_OUTCOMES_SQL = (
    "WITH " + _classified().strip() + "," + _judged(_POSITIVE, partition="key") + "," + _OUTCOMES
    + "\nSELECT seq, key AS series, outcome, window_start FROM outcomes"
)

SYMBOL_TICK_OUTCOME_COUNTS_SQL = (
    "WITH " + _classified().strip() + "," + _judged(_POSITIVE, partition="key") + "," + _OUTCOMES
    + "\nSELECT key, outcome, count(*) AS ticks FROM outcomes GROUP BY key, outcome"
)

_RUNNING_LATEST = _final(60_000_000, candidates=_PARSED)
LATEST_RUNNING_BARS_SQL = _RUNNING_LATEST + f"\nSELECT {_label('ws_us')} AS key, {_bar_value()} AS value FROM bars"

RUNNING_BARS_BY_SYMBOL_SQL = _final(60_000_000, group="key", candidates=_PARSED, partition="key") + f"""
SELECT key AS series, {_label('ws_us')} AS key, {_bar_value()} AS value FROM bars"""


def _round6(x: str) -> str:
    return f"CAST({_enc6(x)} AS DOUBLE)"


def _running_ticks(size_us: int = 60_000_000, partition: str = "") -> str:
    """Per kept tick of the running job: the bar so far and the flag inputs."""
    series = f"{partition}, " if partition else ""
    return (
        "WITH " + _classified(size_us=size_us).strip() + "," + _judged(_PARSED, partition, size_us) + """,
kept AS (SELECT * FROM judged WHERE NOT coalesce(late, false)),
rolled AS (
  SELECT seq, key, price, ws_us,
         first_value(price) OVER w AS open, min(seq) OVER (PARTITION BY """ + series + """ws_us) AS open_seq,
         max(price) FILTER (WHERE NOT isnan(price)) OVER w AS hi,
         min(price) FILTER (WHERE NOT isnan(price)) OVER w AS lo,
         max(price) FILTER (WHERE NOT isnan(price)) OVER wp AS prev_hi,
         min(price) FILTER (WHERE NOT isnan(price)) OVER wp AS prev_lo,
         arg_min(price, seq) FILTER (WHERE price = 0) OVER (PARTITION BY """ + series + """ws_us) AS zero
  FROM kept
  WINDOW w AS (PARTITION BY """ + series + """ws_us ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY """ + series + """ws_us ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
updates AS (
  SELECT seq, key, ws_us, price, open, price AS close,
         CASE WHEN isnan(open) THEN 'NaN'::DOUBLE WHEN hi = 0 THEN zero ELSE hi END AS high,
         CASE WHEN isnan(open) THEN 'NaN'::DOUBLE WHEN lo = 0 THEN zero ELSE lo END AS low,
         seq <> open_seq AND NOT isnan(open) AND NOT isnan(price) AS can_flag, prev_hi, prev_lo
  FROM rolled
)"""
    )


_RUNNING_TICKS = _running_ticks()

_RUNNING_UPDATES = f"""
SELECT seq, {_label('ws_us')} AS key, {_bar_value()} AS value,
       coalesce(can_flag AND price > {_round6('prev_hi')}, false) AS new_high,
       coalesce(can_flag AND price < {_round6('prev_lo')}, false) AS new_low
FROM updates"""

RUNNING_BARS_SQL = _RUNNING_TICKS + _RUNNING_UPDATES

RUNNING_BARS_HOURLY_SQL = _running_ticks(3_600_000_000) + _RUNNING_UPDATES

SYMBOL_RUNNING_BARS_SQL = _running_ticks(partition="key") + f"""
SELECT key AS series, seq, {_label('ws_us')} AS key, {_bar_value()} AS value,
       coalesce(can_flag AND price > {_round6('prev_hi')}, false) AS new_high,
       coalesce(can_flag AND price < {_round6('prev_lo')}, false) AS new_low
FROM updates"""

NEW_EXTREME_TICKS_SQL = f"""
SELECT seq, key, price, new_high, new_low FROM (
{_RUNNING_TICKS}
SELECT seq, {_label('ws_us')} AS key, price,
       coalesce(can_flag AND price > {_round6('prev_hi')}, false) AS new_high,
       coalesce(can_flag AND price < {_round6('prev_lo')}, false) AS new_low
FROM updates) WHERE new_high OR new_low"""

_BAR_RECORDS = "(SELECT DISTINCT key, value, topic, \"partition\", \"offset\", ts FROM bar_records)"


def _decoded(v: str) -> str:
    fields = f"string_split(regexp_replace({v}, ',+$', ''), ',')"
    ok = f"{v} IS NOT NULL AND len({fields}) = 4 AND " + " AND ".join(
        f"regexp_full_match({fields}[{i}], '{_GRAMMAR}')" for i in range(1, 5)
    )
    cols = ", ".join(
        f"CASE WHEN {ok} THEN TRY_CAST(regexp_replace(regexp_replace({fields}[{i}], '^{_PAD}+|{_PAD}+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS {n}"
        for i, n in enumerate(("open", "high", "low", "close"), start=1)
    )
    return cols


DECODED_BARS_SQL = f"""SELECT topic, "partition", "offset", key, ts, {_decoded('value')} FROM {_BAR_RECORDS}"""

REENCODED_BARS_SQL = f"""
SELECT topic, "partition", "offset", key,
       CASE WHEN open IS NULL THEN NULL ELSE {_bar_value()} END AS value
FROM ({DECODED_BARS_SQL})"""

COMPACTED_BAR_CHANGELOG_SQL = f"""
SELECT key, value, {_decoded('value')} FROM (
  SELECT key, arg_max(value, "offset") AS value, arg_max(value IS NULL, "offset") AS deleted
  FROM {_BAR_RECORDS} WHERE key IS NOT NULL GROUP BY key
) WHERE NOT deleted"""

_COMPACTED_KV = f"SELECT key, value FROM ({COMPACTED_BAR_CHANGELOG_SQL})"
_LATEST_KV = f"SELECT key, value FROM ({LATEST_RUNNING_BARS_SQL})"

BAR_STORE_UPSERT_SQL = f"""
SELECT coalesce(u.key, s.key) AS key, CASE WHEN u.key IS NOT NULL THEN u.value ELSE s.value END AS value,
       CASE WHEN u.key IS NOT NULL THEN 'update' ELSE 'store' END AS source
FROM ({_COMPACTED_KV}) s FULL OUTER JOIN ({_LATEST_KV}) u ON s.key = u.key"""

PUBLISHED_BAR_AUDIT_SQL = f"""
SELECT coalesce(p.key, r.key) AS key, p.value AS published_value, r.value AS recomputed_value,
       CASE WHEN p.key IS NOT NULL AND r.key IS NOT NULL AND p.value IS NOT DISTINCT FROM r.value THEN 'match'
            WHEN p.key IS NOT NULL AND r.key IS NOT NULL THEN 'differs'
            WHEN p.key IS NOT NULL THEN 'only_published' ELSE 'only_recomputed' END AS status
FROM ({_COMPACTED_KV}) p FULL OUTER JOIN ({_LATEST_KV}) r ON p.key = r.key"""

_FEED_TICKS = """(
  SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset", topic) AS seq,
         decode(key) AS key, decode(value) AS value, "timestamp" AS ts
  FROM (SELECT DISTINCT * FROM feed_records)
)"""

FEED_FINAL_BARS_SQL = FINAL_BARS_SQL.replace("FROM tick_log)", f"FROM {_FEED_TICKS})", 1)

_FEED_RECORDS = """feed AS (
  SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset", topic) AS seq,
         topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp" AS ts
  FROM (SELECT DISTINCT * FROM feed_records)
)"""

FEED_LATE_TICKS_SQL = (
    "WITH " + _FEED_RECORDS + "," + _classified(source="feed").strip() + "," + _judged(_POSITIVE) + """
SELECT f.topic, f."partition", f."offset", j.key, j.value, j.ts, j.price,
       to_timestamp(j.ws_us // 1000000) AS window_start, j.stream_time
FROM judged j JOIN feed f ON f.seq = j.seq WHERE j.late"""
)
FEED_RUNNING_BARS_SQL = LATEST_RUNNING_BARS_SQL.replace("FROM tick_log)", f"FROM {_FEED_TICKS})", 1)
FEED_FINAL_BARS_BY_SYMBOL_SQL = FINAL_BARS_BY_SYMBOL_SQL.replace("FROM tick_log)", f"FROM {_FEED_TICKS})", 1)


def duckdb_checks() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result SQL states exactly."""
    return {
        "raw_ticks": RAW_TICKS_SQL,
        "nonblank_ticks": NONBLANK_TICKS_SQL,
        "dead_letter_ticks": DEAD_LETTER_TICKS_SQL,
        "parsed_prices": PARSED_PRICES_SQL,
        "positive_prices": POSITIVE_PRICES_SQL,
        "rejected_ticks": REJECTED_TICKS_SQL,
        "reject_counts": REJECT_COUNTS_SQL,
        "ohlc_bars": OHLC_BARS_SQL,
        "late_ticks": LATE_TICKS_SQL,
        "running_late_ticks": RUNNING_LATE_TICKS_SQL,
        "symbol_late_ticks": SYMBOL_LATE_TICKS_SQL,
        "final_bars": FINAL_BARS_SQL,
        "hourly_bars": HOURLY_BARS_SQL,
        "final_bar_table": FINAL_BAR_TABLE_SQL,
        "final_bars_by_symbol": FINAL_BARS_BY_SYMBOL_SQL,
        "pending_bars": PENDING_BARS_SQL,
        "retained_bars": RETAINED_BARS_SQL,
        "late_tick_counts": LATE_TICK_COUNTS_SQL,
        "tick_outcomes": TICK_OUTCOMES_SQL,
        "tick_outcome_counts": TICK_OUTCOME_COUNTS_SQL,
        "running_bars": RUNNING_BARS_SQL,
        "new_extreme_ticks": NEW_EXTREME_TICKS_SQL,
        "running_bars_by_symbol": RUNNING_BARS_BY_SYMBOL_SQL,
        "latest_running_bars": LATEST_RUNNING_BARS_SQL,
        "decoded_bars": DECODED_BARS_SQL,
        "reencoded_bars": REENCODED_BARS_SQL,
        "compacted_bar_changelog": COMPACTED_BAR_CHANGELOG_SQL,
        "bar_store_upsert": BAR_STORE_UPSERT_SQL,
        "published_bar_audit": PUBLISHED_BAR_AUDIT_SQL,
        "feed_final_bars": FEED_FINAL_BARS_SQL,
        "feed_running_bars": FEED_RUNNING_BARS_SQL,
        "final_bars_stream": FINAL_BARS_SQL,
        "resumed_final_bars": FINAL_BARS_SQL,
        "final_bars_by_symbol_stream": FINAL_BARS_BY_SYMBOL_SQL,
        "running_bars_stream": LATEST_RUNNING_BARS_SQL,
        "resumed_running_bars": LATEST_RUNNING_BARS_SQL,
        "dead_letter_stream": DEAD_LETTER_TICKS_SQL,
        "bar_changelog_upsert_stream": _COMPACTED_KV,
        "feed_final_bars_stream": FEED_FINAL_BARS_SQL,
        "feed_running_bars_stream": FEED_RUNNING_BARS_SQL,
        "running_bars_hourly": RUNNING_BARS_HOURLY_SQL,
        "symbol_tick_outcomes": SYMBOL_TICK_OUTCOMES_SQL,
        "symbol_tick_outcome_counts": SYMBOL_TICK_OUTCOME_COUNTS_SQL,
        "symbol_running_bars": SYMBOL_RUNNING_BARS_SQL,
        "feed_late_ticks": FEED_LATE_TICKS_SQL,
        "feed_final_bars_by_symbol": FEED_FINAL_BARS_BY_SYMBOL_SQL,
    }
