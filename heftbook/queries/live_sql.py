"""DuckDB reference SQL for the final results of `heftbook.queries.live`.

Jobs with a batch equivalent reuse its query from `heftbook.queries.intraday_sql`.
"""

from heftbook.queries import NEXT_SESSION_OPEN
from heftbook.queries.intraday_sql import hourly_metrics_sql
from heftbook.queries.shared_sql import (
    INTRADAY_CTES,
    LIVE_FEED_CTES,
    signed_volume_sql,
    top_n_share_sql,
    arrival_lag_sql,
)
from heftbook.queries.trading_sql import fills_near_ticks_sql

_VALUED_CHANGES = """
changes AS (
    SELECT account_id, instrument_id, ts, sum(sum(volume)) OVER so_far AS total_volume,
           max(max(priced_at)) OVER so_far AS priced_at
    FROM effective
    GROUP BY account_id, instrument_id, ts
    WINDOW so_far AS (PARTITION BY account_id, instrument_id ORDER BY ts)
),
valued AS (
    SELECT c.*, total_volume * last_price AS holding_value
    FROM changes c ASOF LEFT JOIN prices p ON c.instrument_id = p.instrument_id AND priced_at >= p.ts
)"""

HOURLY_WITH_LATE_TRADES = hourly_metrics_sql(f"""
effective AS (
    SELECT account_id, instrument_id, ts, ts AS priced_at, volume::BIGINT AS volume FROM opening
    UNION ALL
    SELECT account_id, instrument_id, ts + to_seconds(greatest(lag - 5, 0)), ts, bought FROM {arrival_lag_sql("fills")}
), {_VALUED_CHANGES}""")

HOURLY_OVER_SESSIONS = hourly_metrics_sql(f"""
effective AS (
    SELECT *, ts AS priced_at
    FROM (
        FROM movements
        UNION ALL
        SELECT account_id, instrument_id, TIMESTAMP '{NEXT_SESSION_OPEN}', 0
        FROM movements
        WHERE ts <= '{NEXT_SESSION_OPEN}'
        GROUP BY account_id, instrument_id
        HAVING sum(volume) <> 0
    )
), {_VALUED_CHANGES}""")

CONCENTRATION_ALERTS = f"""
WITH {INTRADAY_CTES},
latest AS (
    SELECT account_id, minute_end, arg_max(holding_value, ts) FILTER (holding_value IS NOT NULL) AS value
    FROM (SELECT DISTINCT account_id, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS minute_end FROM changes)
    JOIN valued USING (account_id)
    WHERE ts < minute_end
    GROUP BY account_id, minute_end, instrument_id
),
checks AS (
    SELECT account_id, minute_end, {top_n_share_sql("value", 2)} AS weight FROM latest WHERE value > 0 GROUP BY ALL
)
SELECT account_id, minute_end, CASE WHEN weight > 0.800000001 THEN 'raised' ELSE 'cleared' END AS alert, weight
FROM checks
QUALIFY (weight > 0.800000001) <> lag(weight > 0.800000001, 1, false) OVER (PARTITION BY account_id ORDER BY minute_end)
"""

CURRENT_HOLDINGS = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, instrument_id, sum(volume)::BIGINT AS total_volume, max(ts) AS ts FROM movements GROUP BY ALL
"""

LATEST_PRICES = f"""
WITH {LIVE_FEED_CTES}
SELECT instrument_id, arg_max(last_price, ts) AS last_price, max(ts) AS ts FROM prices GROUP BY instrument_id
"""

CURRENT_CONCENTRATION = f"""
SELECT account_id, sum(total_volume * last_price) AS market_value,
       {top_n_share_sql("total_volume * last_price", 10)} AS concentration, count(*) - count(last_price) AS n_unpriced
FROM ({CURRENT_HOLDINGS}) LEFT JOIN ({LATEST_PRICES}) USING (instrument_id)
GROUP BY account_id
"""

REPEATED_FILLS = """
SELECT * EXCLUDE (arrived_at), count(*) AS n_copies, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM trades
GROUP BY ALL
HAVING count(*) > 1
"""

POSITION_CHANGELOG = f"""
WITH {LIVE_FEED_CTES},
entries AS (
    SELECT account_id, instrument_id, NULL AS arrived_at, sum(volume) AS volume, max(ts) AS ts FROM opening GROUP BY ALL
    UNION ALL
    SELECT account_id, instrument_id, arrived_at, sum(bought), max(ts) FROM fills GROUP BY ALL
)
SELECT account_id, instrument_id, arrived_at,
       (sum(volume) OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT AS old_volume,
       (sum(volume) OVER pair)::BIGINT AS new_volume, max(ts) OVER pair AS ts
FROM entries
WINDOW pair AS (PARTITION BY account_id, instrument_id ORDER BY arrived_at NULLS FIRST)
QUALIFY arrived_at IS NOT NULL
"""

_MINUTE_END = "date_trunc('minute', ts) + INTERVAL 1 MINUTE"

ON_TIME_FLOW = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, {_MINUTE_END} AS minute_end, count(*) AS n_trades,
       sum({signed_volume_sql("trade_volume")})::BIGINT AS net_volume
FROM {arrival_lag_sql("timed_trades")}
WHERE lag <= 5 AND account_id IS NOT NULL AND trade_volume IS NOT NULL
GROUP BY ALL
"""

PRICE_BARS = f"""
WITH {LIVE_FEED_CTES}
SELECT instrument_id, {_MINUTE_END} AS minute_end,
       first(last_price ORDER BY ts, last_price DESC) AS open_price,
       max(last_price) AS high_price, min(last_price) AS low_price,
       first(last_price ORDER BY ts DESC, last_price DESC) AS close_price, count(*) AS n_ticks
FROM ticks
GROUP BY ALL
"""

MOST_TRADED = f"""
WITH {LIVE_FEED_CTES}
SELECT minute_end,
       row_number() OVER (PARTITION BY minute_end ORDER BY traded_volume DESC, instrument_id)::INTEGER AS volume_rank,
       instrument_id, traded_volume, traded_volume / sum(traded_volume) OVER (PARTITION BY minute_end) AS volume_share
FROM (
    SELECT {_MINUTE_END} AS minute_end, instrument_id, sum(trade_volume)::BIGINT AS traded_volume
    FROM timed_trades
    WHERE instrument_id IS NOT NULL AND trade_volume > 0
    GROUP BY ALL
)
QUALIFY volume_rank <= 10
"""

OFF_MARKET_TRADES = f"""
SELECT * EXCLUDE (n_ticks)
FROM ({fills_near_ticks_sql("last_price > 0")})
WHERE isfinite(trade_price) AND trade_price > 0 AND trade_price NOT BETWEEN low_price AND high_price
"""
