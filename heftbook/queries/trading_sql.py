"""DuckDB reference SQL for `heftbook.queries.trading`."""

from heftbook.queries.shared_sql import LIVE_FEED_CTES, signed_volume_sql

ORDER_FILLS = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, order_id, instrument_id, direction, count(*) AS n_fills, sum(trade_volume)::BIGINT AS filled_volume,
       sum(trade_price * trade_volume) / sum(trade_volume) AS average_price, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable_fills
WHERE order_id IS NOT NULL
GROUP BY ALL
"""

CUMULATIVE_TURNOVER = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, minute_end, count(*) AS n_fills, sum(trade_volume)::BIGINT AS traded_volume,
       sum(trade_volume * trade_price) AS traded_amount
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('minute', ts) + INTERVAL 1 MINUTE, ts::DATE + INTERVAL 1 DAY, INTERVAL 1 MINUTE
    )) AS minute_end
    FROM usable_fills
)
GROUP BY ALL
"""

SLIPPAGE = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, f.ts::DATE AS trade_date, count(*) AS n_fills, count(last_price) AS n_quoted,
       round(sum(bought * (trade_price - last_price)), 4) AS slippage,
       max(date_diff('second', p.ts, f.ts)) AS max_quote_age
FROM usable_fills f
ASOF LEFT JOIN (FROM prices WHERE last_price > 0) p ON f.instrument_id = p.instrument_id AND f.ts >= p.ts
GROUP BY ALL
"""


def fills_near_ticks_sql(tick_condition: str) -> str:
    """Return SQL that aggregates, for each fill, the ticks within one second that match `tick_condition`."""
    return f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, order_id, f.instrument_id, f.ts, trade_price,
       count(*) AS n_ticks, min(last_price) AS low_price, max(last_price) AS high_price
FROM (SELECT *, row_number() OVER () AS fill FROM timed_trades) f
JOIN ticks t ON f.instrument_id = t.instrument_id AND t.ts BETWEEN f.ts - INTERVAL 1 SECOND AND f.ts + INTERVAL 1 SECOND
WHERE {tick_condition}
GROUP BY fill, account_id, order_id, f.instrument_id, f.ts, trade_price
"""


FILLS_WITH_NEARBY_TICKS = fills_near_ticks_sql("true")

MARKED_PROFIT = f"""
WITH {LIVE_FEED_CTES},
marks AS (
    SELECT instrument_id, arg_min(last_price, ts) AS first_mark, arg_max(last_price, ts) AS last_mark
    FROM prices
    WHERE last_price > 0
    GROUP BY instrument_id
),
sums AS (
    SELECT account_id, sum(opened * first_mark) AS at_start, sum(bought * trade_price) AS paid,
           sum((opened + bought) * last_mark) AS at_end
    FROM (
        SELECT account_id, instrument_id, {signed_volume_sql("volume")} AS opened, 0 AS bought, 0 AS trade_price FROM opening
        UNION ALL
        SELECT account_id, instrument_id, 0, bought, trade_price FROM usable_fills
    )
    JOIN marks USING (instrument_id)
    GROUP BY account_id
)
SELECT account_id, round(at_start, 4) AS start_value, round(paid, 4) AS net_bought, round(at_end, 4) AS end_value,
       round(at_end - at_start - paid, 4) AS profit
FROM sums
"""

FIFO_PROFIT = f"""
WITH {LIVE_FEED_CTES},
lots AS (
    SELECT *,
           sum(trade_volume) OVER (
               PARTITION BY account_id, instrument_id, direction
               ORDER BY ts, arrived_at, trade_price, trade_volume ROWS UNBOUNDED PRECEDING
           ) AS last_share,
           last_share - trade_volume AS shares_before
    FROM usable_fills
),
matches AS (
    SELECT account_id, instrument_id, s.trade_price - b.trade_price AS gain,
           least(b.last_share, s.last_share) - greatest(b.shares_before, s.shares_before) AS shares
    FROM lots b JOIN lots s USING (account_id, instrument_id)
    WHERE b.direction = 'Long' AND s.direction = 'Short' AND shares > 0
)
SELECT account_id, instrument_id, coalesce(sum(shares), 0)::BIGINT AS matched_volume, open_volume,
       round(coalesce(sum(shares * gain), 0), 4) AS realized_profit
FROM (SELECT account_id, instrument_id, sum(bought)::BIGINT AS open_volume FROM usable_fills GROUP BY ALL)
LEFT JOIN matches USING (account_id, instrument_id)
GROUP BY account_id, instrument_id, open_volume
"""
