"""DuckDB SQL reference implementations of the queries in `heftbook.queries.daily`."""

from heftbook.queries import REPORT_DAY
from heftbook.queries.shared_sql import (
    DAILY_CTES,
    LIVE_FEED_CTES,
    signed_volume_sql,
    top_n_share_sql,
)

_LIVE_CLOSES = """
live_closes AS (
    SELECT strftime(ts, '%Y-%m-%d') AS dt, instrument_id, first(last_price ORDER BY ts DESC) AS live_close
    FROM prices
    GROUP BY ALL
)"""

TOP_WEIGHT_HISTORY = f"""
WITH {DAILY_CTES}
SELECT dt, account_id, {top_n_share_sql("value", 2)} AS top_n_weight, sum(value) AS market_value
FROM row_values
GROUP BY dt, account_id
"""

TOP_WEIGHT_REPORT = f"FROM ({TOP_WEIGHT_HISTORY}) WHERE dt = '{REPORT_DAY}'"

RESTATED_REPORT = f"""
WITH {LIVE_FEED_CTES},
closes AS (
    SELECT instrument_id,
           first(last_price ORDER BY ts DESC, last_price DESC) AS final,
           first(last_price ORDER BY ts DESC, last_price DESC) FILTER (arrived_at <= '{REPORT_DAY} 15:00:05') AS early
    FROM ticks
    WHERE ts::DATE = '{REPORT_DAY}'
    GROUP BY instrument_id
)
SELECT account_id, {top_n_share_sql("volume * final", 2)} AS top_n_weight, sum(volume * final) AS market_value,
       bool_or(early IS DISTINCT FROM final) AS restated
FROM daily_holdings JOIN closes USING (instrument_id)
WHERE dt = '{REPORT_DAY}' AND account_id IS NOT NULL AND volume IS NOT NULL
GROUP BY account_id
"""

FORWARD_FILLED_REPORT = f"""
WITH {DAILY_CTES}
SELECT h.dt, account_id, {top_n_share_sql("volume * close", 2)} AS top_n_weight, sum(volume * close) AS market_value,
       count(*) FILTER (c.dt < h.dt) AS n_carried
FROM daily_holdings h
ASOF JOIN (FROM closes WHERE close IS NOT NULL) c ON h.instrument_id = c.instrument_id AND h.dt >= c.dt
WHERE account_id IS NOT NULL AND volume IS NOT NULL
GROUP BY h.dt, account_id
"""

CLOSING_PRICES = f"WITH {DAILY_CTES} SELECT instrument_id, dt, close AS last_price, ts, n_quotes FROM closes"

VALUATION_STATEMENT = f"""
WITH {DAILY_CTES}
SELECT dt, account_id, instrument_id, direction, volume, close AS last_price, value AS holding_value,
       value / nullif(sum(value) OVER (PARTITION BY dt, account_id), 0) AS weight
FROM row_values
"""

TOP_HOLDINGS = f"""
SELECT dt, account_id,
       row_number() OVER (
           PARTITION BY dt, account_id ORDER BY holding_value DESC NULLS LAST, instrument_id
       )::INTEGER AS holding_rank,
       instrument_id, holding_value, weight
FROM ({VALUATION_STATEMENT})
QUALIFY holding_rank <= 2
"""

UNPRICED_HOLDINGS = f"""
WITH {DAILY_CTES}
SELECT dt, instrument_id, CASE WHEN n_quotes IS NULL THEN 'no_quote' ELSE 'null_close' END AS reason,
       count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts, sum(volume)::BIGINT AS total_volume
FROM daily_holdings LEFT JOIN closes USING (instrument_id, dt)
WHERE instrument_id IS NOT NULL AND close IS NULL
GROUP BY ALL
"""

CONCENTRATION_PROFILE = f"""
WITH {DAILY_CTES}
SELECT dt, account_id, count(*) AS n_positions,
       {top_n_share_sql("worth", 1)} AS weight_top1,
       {top_n_share_sql("worth", 2)} AS weight_top2,
       {top_n_share_sql("worth", 5)} AS weight_top5,
       {top_n_share_sql("worth", 10)} AS weight_top10,
       sum(weight * weight) AS herfindahl
FROM (SELECT *, worth / sum(worth) OVER (PARTITION BY dt, account_id) AS weight FROM positions)
GROUP BY dt, account_id
"""

LONG_SHORT_EXPOSURE = f"""
WITH {DAILY_CTES},
exposures AS (
    SELECT dt, account_id, sum({signed_volume_sql("volume")})::BIGINT * close AS exposure
    FROM row_values
    WHERE volume IS NOT NULL AND close > 0
    GROUP BY dt, account_id, instrument_id, close
)
SELECT dt, account_id, sum(greatest(exposure, 0)) AS long_value, sum(greatest(-exposure, 0)) AS short_value,
       sum(abs(exposure)) AS gross_value, {top_n_share_sql("abs(exposure)", 2)} AS gross_weight_top2
FROM exposures
GROUP BY dt, account_id
"""

TOP_HOLDING_CHANGES = f"""
WITH {DAILY_CTES},
tops AS (
    FROM positions QUALIFY row_number() OVER (PARTITION BY dt, account_id ORDER BY worth DESC, instrument_id) <= 2
),
sides AS (
    SELECT dt, account_id, instrument_id, 'entered' AS side FROM tops
    UNION ALL
    SELECT next_dt, account_id, instrument_id, 'left' FROM tops JOIN days USING (dt)
)
SELECT dt, account_id, instrument_id, any_value(side) AS movement
FROM (FROM sides QUALIFY count(DISTINCT side) OVER (PARTITION BY dt, account_id) = 2)
GROUP BY ALL
HAVING count(*) = 1
"""

HOLDER_CONCENTRATION = f"""
SELECT dt, instrument_id, count(*) AS n_holders, sum(stake)::BIGINT AS total_volume,
       {top_n_share_sql("stake", 10)} AS share_top10, first(account_id ORDER BY stake DESC, account_id) AS largest_holder
FROM (
    SELECT dt, instrument_id, account_id, sum(volume)::BIGINT AS stake
    FROM daily_holdings
    WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL AND volume > 0
    GROUP BY ALL
)
GROUP BY dt, instrument_id
"""

FIRM_CONCENTRATION = f"""
WITH {DAILY_CTES},
firm AS (
    SELECT dt, sum(worth) AS value,
           CASE WHEN contains(instrument_id, '.') THEN split(instrument_id, '.')[-1] ELSE 'none' END AS exchange
    FROM positions
    GROUP BY dt, instrument_id
)
SELECT dt, grouping(exchange) = 1 AS is_total, coalesce(exchange, 'all') AS exchange_code,
       count(*) AS n_instruments, sum(value) AS market_value, {top_n_share_sql("value", 10)} AS weight_top10
FROM firm
GROUP BY GROUPING SETS ((dt, exchange), (dt))
"""

BREACH_EPISODES = f"""
WITH {DAILY_CTES},
breaches AS (
    SELECT *, lag(dt) OVER (PARTITION BY account_id ORDER BY dt) IS DISTINCT FROM previous_dt AS starts_run
    FROM ({TOP_WEIGHT_HISTORY}) JOIN days USING (dt)
    WHERE top_n_weight > 0.800000001
)
SELECT account_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_days, max(top_n_weight) AS peak_weight,
       max(dt) = (SELECT max(dt) FROM days) AS ongoing
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY account_id ORDER BY dt) AS run FROM breaches)
GROUP BY account_id, run
"""

BREACH_CAUSES = f"""
WITH {DAILY_CTES},
weights AS (SELECT dt, account_id, top_n_weight AS weight FROM ({TOP_WEIGHT_HISTORY})),
untraded AS (
    SELECT next_dt AS dt, account_id, {top_n_share_sql("volume * later.close", 2)} AS untraded_weight,
           bool_or(volume * earlier.close IS NOT NULL AND later.close IS NULL) AS lost_close
    FROM daily_holdings h
    JOIN days ON days.dt = h.dt
    LEFT JOIN closes earlier ON earlier.instrument_id = h.instrument_id AND earlier.dt = h.dt
    LEFT JOIN closes later ON later.instrument_id = h.instrument_id AND later.dt = next_dt
    GROUP BY next_dt, account_id
)
SELECT w.dt, w.account_id, previous.weight AS previous_weight, w.weight, untraded_weight,
       CASE WHEN untraded_weight <= 0.800000001 THEN 'holdings' WHEN lost_close THEN 'unpriced' ELSE 'prices' END
           AS cause
FROM weights w
JOIN untraded USING (dt, account_id)
JOIN days USING (dt)
JOIN weights previous ON previous.dt = previous_dt AND previous.account_id = w.account_id
WHERE w.weight > 0.800000001 AND previous.weight <= 0.800000001
"""

CLOSE_MISMATCHES = f"""
WITH {DAILY_CTES}, {LIVE_FEED_CTES}, {_LIVE_CLOSES},
archived AS (SELECT dt, instrument_id, close AS archived_close FROM closes WHERE dt IN (SELECT dt FROM live_closes)),
held AS (SELECT dt, instrument_id, sum(volume) AS volume FROM daily_holdings WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT dt, instrument_id, archived_close, live_close, coalesce(volume, 0)::BIGINT AS held_volume,
       held_volume * (coalesce(archived_close, 0) - coalesce(live_close, 0)) AS value_difference
FROM archived FULL JOIN live_closes USING (dt, instrument_id) LEFT JOIN held USING (dt, instrument_id)
WHERE archived_close IS DISTINCT FROM live_close
"""

CLOSED_DAYS_REPORT = f"""
WITH {LIVE_FEED_CTES}, {_LIVE_CLOSES},
worths AS (
    SELECT dt, account_id, abs(sum(bought)) * live_close AS worth
    FROM (
        SELECT account_id, instrument_id, ts, {signed_volume_sql("volume")} AS bought FROM opening
        UNION ALL
        SELECT account_id, instrument_id, ts, bought FROM fills
    )
    JOIN live_closes USING (instrument_id)
    WHERE dt >= '{REPORT_DAY}' AND ts::DATE <= dt::DATE
    GROUP BY dt, account_id, instrument_id, live_close
    HAVING sum(bought) <> 0
)
SELECT dt, account_id, {top_n_share_sql("worth", 2)} AS top_n_weight, sum(worth) AS market_value
FROM worths
GROUP BY dt, account_id
"""

CAPPED_WEIGHTS = f"""
WITH RECURSIVE {DAILY_CTES},
weights AS (
    SELECT account_id, instrument_id, worth / sum(worth) OVER account AS weight,
           greatest(0.25, 1 / count(*) OVER account) AS cap
    FROM positions
    WHERE dt = '{REPORT_DAY}'
    WINDOW account AS (PARTITION BY account_id)
),
spread AS (
    SELECT 0 AS pass, *, weight AS target FROM weights
    UNION ALL
    SELECT pass + 1, account_id, instrument_id, weight, cap,
           CASE WHEN target >= cap THEN cap
                ELSE weight * (1 - cap * count(*) FILTER (target >= cap) OVER account)
                     / sum(weight) FILTER (target < cap) OVER account
           END
    FROM spread
    WHERE pass < 6
    WINDOW account AS (PARTITION BY account_id)
)
SELECT account_id, instrument_id, weight, target AS target_weight FROM spread WHERE pass = 6
"""

VALUE_CHANGE_ATTRIBUTION = f"""
WITH {DAILY_CTES},
volumes AS (
    SELECT dt, account_id, instrument_id, sum(volume)::BIGINT AS volume
    FROM daily_holdings
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT dt, account_id, instrument_id, coalesce(o.volume, 0) AS old_volume, coalesce(n.volume, 0) AS new_volume
    FROM volumes n
    FULL JOIN (SELECT next_dt AS dt, account_id, instrument_id, volume FROM volumes JOIN days USING (dt)) o
        USING (dt, account_id, instrument_id)
)
SELECT v.dt, account_id,
       round(sum(old_volume * o.close), 4) AS start_value,
       round(sum(old_volume * (n.close - o.close)), 4) AS price_effect,
       round(sum((new_volume - old_volume) * n.close), 4) AS volume_effect
FROM compared v
JOIN days d ON d.dt = v.dt
JOIN closes n ON n.instrument_id = v.instrument_id AND n.dt = d.dt AND n.close > 0
JOIN closes o ON o.instrument_id = v.instrument_id AND o.dt = d.previous_dt AND o.close > 0
GROUP BY v.dt, account_id
"""

VALUE_AT_RISK = f"""
WITH {DAILY_CTES},
scenarios AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT dt FROM daily_prices WHERE dt <= '{REPORT_DAY}')
    QUALIFY previous_dt IS NOT NULL
),
losses AS (
    SELECT account_id, -sum(worth * CASE WHEN n.close > 0 AND o.close > 0 THEN n.close / o.close - 1 ELSE 0 END) AS loss
    FROM positions p
    JOIN scenarios s ON s.dt <= p.dt
    LEFT JOIN closes n ON n.instrument_id = p.instrument_id AND n.dt = s.dt
    LEFT JOIN closes o ON o.instrument_id = p.instrument_id AND o.dt = s.previous_dt
    WHERE p.dt = '{REPORT_DAY}'
    GROUP BY account_id, s.dt
)
FROM (SELECT account_id, sum(worth) AS market_value FROM positions WHERE dt = '{REPORT_DAY}' GROUP BY ALL)
LEFT JOIN (
    SELECT account_id, max(loss) AS worst_loss, list(loss ORDER BY loss DESC)[(count(*) + 19) // 20] AS loss_95
    FROM losses
    GROUP BY account_id
) USING (account_id)
"""
