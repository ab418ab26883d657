"""DuckDB SQL reference implementations for `heftbook.queries.intraday`. The streaming versions must also match."""

from heftbook.queries import REPORT_DAY
from heftbook.queries.shared_sql import (
    INTRADAY_CTES,
    LIVE_FEED_CTES,
    SNAPSHOTS_CTE,
    signed_volume_sql,
    top_n_share_sql,
    arrival_lag_sql,
)

POSITION_CHANGES = f"WITH {INTRADAY_CTES} FROM changes"

HOLDING_VALUES = f"WITH {INTRADAY_CTES} FROM valued"

MINUTE_SNAPSHOTS = f"WITH {INTRADAY_CTES} SELECT * EXCLUDE (label_time) FROM snapshots"

MINUTE_MARKET_VALUE = f"""
WITH {INTRADAY_CTES}
SELECT account_id, label_time, count(*) AS n_instruments, sum(holding_value) AS market_value
FROM snapshots
GROUP BY ALL
"""

MINUTE_TOP_WEIGHTS = f"""
WITH {INTRADAY_CTES}
SELECT account_id, label_time, instrument_id,
       row_number() OVER (label ORDER BY holding_value DESC NULLS LAST, instrument_id)::INTEGER AS holding_rank,
       holding_value, holding_value / nullif(sum(holding_value) OVER label, 0) AS weight
FROM snapshots
WINDOW label AS (PARTITION BY account_id, label_time)
QUALIFY holding_rank <= 10
"""

_HOUR_END = "date_trunc('hour', label_time) + INTERVAL 1 HOUR"

HOURLY_MARKET_VALUE = f"""
SELECT account_id, {_HOUR_END} AS ts, sum(market_value) AS market_value FROM ({MINUTE_MARKET_VALUE}) GROUP BY ALL
"""

HOURLY_WEIGHT_AND_VALUE = f"""
FROM (SELECT account_id, {_HOUR_END} AS ts, avg(weight) AS weight_top10 FROM ({MINUTE_TOP_WEIGHTS}) GROUP BY ALL)
JOIN ({HOURLY_MARKET_VALUE}) USING (account_id, ts)
"""

LATE_ROW_IMPACT = f"""
WITH on_time_trades AS MATERIALIZED (
    WITH {LIVE_FEED_CTES} SELECT * REPLACE (ts::VARCHAR AS ts) FROM {arrival_lag_sql("timed_trades")} WHERE lag <= 5
),
on_time_ticks AS MATERIALIZED (
    WITH {LIVE_FEED_CTES} SELECT * REPLACE (ts::VARCHAR AS ts) FROM {arrival_lag_sql("timed_ticks")} WHERE lag <= 5
)
FROM ({HOURLY_MARKET_VALUE})
LEFT JOIN (
    WITH trades AS (FROM on_time_trades), price_ticks AS (FROM on_time_ticks)
    SELECT account_id, ts, market_value AS on_time_value FROM ({HOURLY_MARKET_VALUE})
) USING (account_id, ts)
"""


def hourly_metrics_sql(valuation_ctes: str) -> str:
    """Build SQL for hourly weight and market value. The last CTE must be `valued`, the priced position changes."""
    return f"""
WITH {LIVE_FEED_CTES}, {valuation_ctes}, {SNAPSHOTS_CTE}
SELECT account_id, {_HOUR_END} AS ts, avg(weight) FILTER (place <= 10) AS weight_top10,
       sum(holding_value) AS market_value
FROM (
    SELECT *, row_number() OVER (label ORDER BY holding_value DESC NULLS LAST) AS place,
           holding_value / nullif(sum(holding_value) OVER label, 0) AS weight
    FROM snapshots
    WINDOW label AS (PARTITION BY account_id, label_time)
)
GROUP BY ALL
"""


# The event-time window for each hourly result ends two minutes before the hour and is finalized five seconds later.
_VALUED_AS_PUBLISHED = """
arrivals AS (
    SELECT DISTINCT arrived_at, max(ts) FILTER (is_fill) OVER earlier AS fill,
           max(ts) FILTER (NOT is_fill) OVER earlier AS tick
    FROM (SELECT arrived_at, ts, true AS is_fill FROM fills UNION ALL SELECT arrived_at, ts, false FROM ticks)
    WINDOW earlier AS (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
closed AS (
    SELECT arrived_at, date_trunc('hour', least(fill, tick) + INTERVAL 115 SECOND) - INTERVAL 2 MINUTE AS first_open
    FROM arrivals
    WHERE fill IS NOT NULL AND tick IS NOT NULL
),
changes AS (
    SELECT account_id, instrument_id, ts, sum(sum(volume)) OVER (PARTITION BY account_id, instrument_id ORDER BY ts)
        AS total_volume
    FROM (
        SELECT account_id, instrument_id, ts, volume FROM opening
        UNION ALL
        SELECT account_id, instrument_id, greatest(ts, first_open), bought
        FROM fills LEFT JOIN closed USING (arrived_at)
    )
    GROUP BY account_id, instrument_id, ts
),
known AS (
    SELECT DISTINCT instrument_id, greatest(ts, first_open) AS since,
           (max({'ts': ts, 'price': last_price}) OVER (PARTITION BY instrument_id ORDER BY since)).price AS price
    FROM ticks LEFT JOIN closed USING (arrived_at)
),
valued AS (
    SELECT c.*, total_volume * price AS holding_value
    FROM changes c ASOF LEFT JOIN known k ON c.instrument_id = k.instrument_id AND ts >= since
)"""

REPLAY_DIFFERENCES = f"""
FROM ({HOURLY_MARKET_VALUE})
FULL JOIN (SELECT account_id, ts, market_value AS published_value FROM ({hourly_metrics_sql(_VALUED_AS_PUBLISHED)}))
USING (account_id, ts)
"""

_MINUTE_CONCENTRATION = f"""
WITH {INTRADAY_CTES}
SELECT account_id, label_time, {top_n_share_sql("holding_value", 10)} AS concentration
FROM snapshots
GROUP BY account_id, label_time
HAVING concentration IS NOT NULL
"""

HOURLY_CONCENTRATION = f"""
SELECT account_id, {_HOUR_END} AS ts, count(*) AS n_minutes,
       avg(concentration) AS mean_concentration, max(concentration) AS max_concentration
FROM ({_MINUTE_CONCENTRATION})
GROUP BY ALL
"""

SLIDING_CONCENTRATION = f"""
SELECT account_id, label_time, count(*) OVER recent AS n_minutes, avg(concentration) OVER recent AS mean_concentration
FROM ({_MINUTE_CONCENTRATION})
WINDOW recent AS (PARTITION BY account_id ORDER BY label_time RANGE INTERVAL 59 MINUTE PRECEDING)
"""

MARK_TO_MARKET = f"""
WITH {INTRADAY_CTES},
session_minutes AS (
    SELECT unnest(generate_series(day + TIME '09:31:00', day + TIME '15:00:00', INTERVAL 1 MINUTE)) AS minute_end
    FROM (SELECT DISTINCT ts::DATE AS day FROM ticks)
),
grid AS (
    SELECT *, unnest((SELECT list(minute_end) FROM session_minutes)) AS minute_end
    FROM (SELECT DISTINCT account_id, instrument_id FROM changes)
)
SELECT g.account_id, minute_end, sum(total_volume * last_price) AS market_value,
       {top_n_share_sql("total_volume * last_price", 10)} AS concentration
FROM grid g
ASOF JOIN changes c ON g.account_id = c.account_id AND g.instrument_id = c.instrument_id AND minute_end > c.ts
ASOF JOIN prices p ON g.instrument_id = p.instrument_id AND minute_end > p.ts
GROUP BY g.account_id, minute_end
"""

POSITION_BREAKS = f"""
WITH {LIVE_FEED_CTES},
days AS (SELECT DISTINCT dt FROM daily_holdings WHERE dt >= '{REPORT_DAY}'),
moves AS (
    SELECT account_id, instrument_id, '' AS day, {signed_volume_sql("volume")} AS volume FROM opening
    UNION ALL
    SELECT account_id, instrument_id, strftime(ts, '%Y-%m-%d'), bought FROM fills
),
expected AS (
    SELECT dt, account_id, instrument_id, sum(volume)::BIGINT AS volume FROM moves JOIN days ON day <= dt GROUP BY ALL
),
booked AS (
    SELECT dt, account_id, instrument_id, sum({signed_volume_sql("volume")})::BIGINT AS volume
    FROM daily_holdings JOIN days USING (dt)
    WHERE account_id IN (SELECT account_id FROM moves) AND instrument_id IS NOT NULL
    GROUP BY ALL
)
SELECT dt, account_id, instrument_id, coalesce(e.volume, 0) AS expected_volume, coalesce(b.volume, 0) AS booked_volume,
       booked_volume - expected_volume AS difference
FROM expected e FULL JOIN booked b USING (dt, account_id, instrument_id)
WHERE difference <> 0
"""

ROLLED_HOLDINGS = f"""
WITH {LIVE_FEED_CTES}
SELECT account_id, instrument_id, CASE WHEN sum(bought) > 0 THEN 'Long' ELSE 'Short' END AS direction,
       abs(sum(bought))::BIGINT AS volume
FROM (
    SELECT account_id, instrument_id, {signed_volume_sql("volume")} AS bought FROM opening
    UNION ALL
    SELECT account_id, instrument_id, bought FROM fills
)
GROUP BY account_id, instrument_id
HAVING sum(bought) <> 0
"""

PRICE_VERSIONS = f"""
WITH {LIVE_FEED_CTES}
SELECT instrument_id, ts AS valid_from, lead(ts) OVER (PARTITION BY instrument_id ORDER BY ts) AS valid_to, last_price
FROM (FROM prices QUALIFY last_price IS DISTINCT FROM lag(last_price) OVER (PARTITION BY instrument_id ORDER BY ts))
"""
