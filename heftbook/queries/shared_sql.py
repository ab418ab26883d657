"""Common table expressions shared by the reports' reference SQL.

The queries run on DuckDB, against views named after the archive tables. They define each
result as directly as possible and are not optimized for performance.
"""

from heftbook.queries import SESSION_OPEN


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def signed_volume_sql(volume: str) -> str:
    """Return SQL for a volume signed by the row's direction."""
    return f"{volume}::BIGINT * CASE direction WHEN 'Long' THEN 1 WHEN 'Short' THEN -1 ELSE 0 END"


def top_n_share_sql(value: str, n: int) -> str:
    """Return a SQL aggregate that divides the sum of the `n` largest values by the total."""
    return f"list_sum(list({value} ORDER BY {value} DESC NULLS LAST)[1:{n}]) / nullif(sum({value}), 0)"


def arrival_lag_sql(table: str) -> str:
    """Return a subquery adding `lag`: seconds behind the maximum event time of strictly earlier arrivals."""
    return f"""(
    SELECT *, greatest(0, date_diff('second', ts, max(ts) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS lag
    FROM {table}
)"""


DAILY_CTES = """
closes AS (
    SELECT instrument_id, dt, CASE WHEN isfinite(last_price) THEN last_price END AS close, ts,
           count(*) OVER (PARTITION BY instrument_id, dt) AS n_quotes
    FROM daily_prices
    WHERE instrument_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument_id, dt ORDER BY ts DESC NULLS LAST, close DESC NULLS LAST) = 1
),
row_values AS (
    SELECT h.*, close, volume * close AS value
    FROM daily_holdings h JOIN closes USING (instrument_id, dt)
    WHERE account_id IS NOT NULL
),
positions AS (
    SELECT dt, account_id, instrument_id, sum(volume)::BIGINT * close AS worth
    FROM row_values
    GROUP BY dt, account_id, instrument_id, close
    HAVING worth > 0
),
days AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt, lead(dt) OVER (ORDER BY dt) AS next_dt
    FROM (SELECT DISTINCT dt FROM daily_holdings)
)"""

LIVE_FEED_CTES = f"""
timed_trades AS (FROM (SELECT * REPLACE ({parse_timestamp_sql("ts")} AS ts) FROM trades) WHERE ts IS NOT NULL),
timed_ticks AS (FROM (SELECT * REPLACE ({parse_timestamp_sql("ts")} AS ts) FROM price_ticks) WHERE ts IS NOT NULL),
ticks AS (FROM timed_ticks WHERE instrument_id IS NOT NULL AND isfinite(last_price)),
prices AS (SELECT instrument_id, ts, max(last_price) AS last_price FROM ticks GROUP BY ALL),
fills AS (
    SELECT *, {signed_volume_sql("trade_volume")} AS bought
    FROM timed_trades
    WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL AND trade_volume IS NOT NULL
),
usable_fills AS (
    FROM fills WHERE direction IN ('Long', 'Short') AND trade_volume > 0 AND isfinite(trade_price) AND trade_price > 0
),
opening AS (
    SELECT *, TIMESTAMP '{SESSION_OPEN}' AS ts
    FROM opening_holdings
    WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL AND volume IS NOT NULL
),
movements AS (
    SELECT account_id, instrument_id, ts, volume::BIGINT AS volume FROM opening
    UNION ALL
    SELECT account_id, instrument_id, ts, bought FROM fills
)"""

SNAPSHOTS_CTE = """
snapshots AS (
    SELECT account_id, instrument_id, snapshot_time, snapshot_time + INTERVAL 1 MINUTE AS label_time,
           arg_max(holding_value, ts) FILTER (holding_value IS NOT NULL) AS holding_value
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('minute', ts) + INTERVAL 1 MINUTE, ts::DATE + INTERVAL 1 DAY, INTERVAL 1 MINUTE
        )) AS snapshot_time
        FROM valued
    )
    GROUP BY ALL
)"""

INTRADAY_CTES = f"""{LIVE_FEED_CTES},
changes AS (
    SELECT account_id, instrument_id, ts, sum(volume)::BIGINT AS volume_change,
           (sum(sum(volume)) OVER (PARTITION BY account_id, instrument_id ORDER BY ts))::BIGINT AS total_volume
    FROM movements
    GROUP BY account_id, instrument_id, ts
),
valued AS (
    SELECT c.account_id, c.instrument_id, c.ts, total_volume, last_price, p.ts AS price_ts,
           total_volume * last_price AS holding_value
    FROM changes c ASOF LEFT JOIN prices p ON c.instrument_id = p.instrument_id AND c.ts >= p.ts
),
{SNAPSHOTS_CTE}"""
