"""DuckDB SQL reference implementations of the queries in `heftbook.queries.feeds`."""

from heftbook.queries import SESSION_OPEN
from heftbook.queries.daily_sql import TOP_WEIGHT_HISTORY
from heftbook.queries.shared_sql import (
    LIVE_FEED_CTES,
    parse_timestamp_sql,
    arrival_lag_sql,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _invalid_number_sql(field: str, pattern: str, sql_type: str) -> str:
    cast_check = f"isfinite(try_cast({field} AS {sql_type})::DOUBLE) IS TRUE"
    return f"({field} IS NOT NULL AND NOT (regexp_full_match({field}, '{pattern}') AND {cast_check}))"


_VALIDATED_LINES = f"""
layouts(feed, width, account_at, volume_at, price_at, ts_at) AS (
    VALUES ('daily_holdings', 4, 1, 4, NULL, NULL),
           ('opening_holdings', 4, 1, 4, NULL, NULL),
           ('daily_prices', 3, NULL, NULL, 2, 3),
           ('price_ticks', 3, NULL, NULL, 2, 3),
           ('trades', 8, 1, 7, 6, 8)
),
records AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_FIELD},)+') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)
    ] END AS f
    FROM feed_lines
),
checked AS (
    SELECT feed, file_path, f, nullif(regexp_extract(file_path, '(?:^|/)dt=([^/]*)/[^/]*$', 1), '') AS dt,
           CASE WHEN raw_line = '' THEN 'empty'
                WHEN (len(f) = width) IS NOT TRUE THEN 'shape'
                WHEN {_invalid_number_sql("f[account_at]", "-?[0-9]+", "BIGINT")}
                  OR {_invalid_number_sql("f[volume_at]", "-?[0-9]+", "INTEGER")}
                  OR {_invalid_number_sql("f[price_at]", "-?[0-9]+([.][0-9]+)?", "DOUBLE")} THEN 'number'
                WHEN f[ts_at] IS NOT NULL AND {parse_timestamp_sql("f[ts_at]")} IS NULL THEN 'time'
                ELSE 'good'
           END AS verdict
    FROM records LEFT JOIN layouts USING (feed)
),
good AS MATERIALIZED (FROM checked WHERE verdict = 'good')"""

LOADED_HOLDINGS = f"""
WITH {_VALIDATED_LINES}
SELECT f[1]::BIGINT AS account_id, f[2] AS instrument_id, f[3] AS direction, f[4]::INTEGER AS volume, dt
FROM good
WHERE feed = 'daily_holdings'
"""

LOADED_PRICES = f"""
WITH {_VALIDATED_LINES}
SELECT f[1] AS instrument_id, f[2]::DOUBLE AS last_price, f[3]::TIMESTAMP AS ts, dt, f[3][:10] <> dt AS misfiled
FROM good
WHERE feed = 'daily_prices'
"""

TOP_WEIGHT_FROM_RAW_FEEDS = f"""
WITH daily_holdings AS MATERIALIZED ({LOADED_HOLDINGS}), daily_prices AS MATERIALIZED ({LOADED_PRICES})
FROM ({TOP_WEIGHT_HISTORY})
"""

LOADED_OPENING_EVENTS = f"""
WITH {_VALIDATED_LINES}
SELECT f[1]::BIGINT AS account_id, f[2] AS instrument_id, 'Long' AS direction, f[4]::INTEGER AS volume,
       TIMESTAMP '{SESSION_OPEN}' AS ts
FROM good
WHERE feed = 'opening_holdings'
"""

LOADED_TICKS = f"""
WITH {_VALIDATED_LINES}
SELECT f[1] AS instrument_id, f[2]::DOUBLE AS last_price, f[3]::TIMESTAMP AS ts FROM good WHERE feed = 'price_ticks'
"""

LOADED_TRADES = f"""
WITH {_VALIDATED_LINES}
SELECT f[1]::BIGINT AS account_id, f[2] AS order_id, f[3] AS instrument_id, f[4] AS direction, f[5] AS offset_flag,
       f[6]::DOUBLE AS trade_price, f[7]::INTEGER AS trade_volume, f[8]::TIMESTAMP AS ts
FROM good
WHERE feed = 'trades'
"""

REJECT_REPORT = f"""
WITH {_VALIDATED_LINES}
SELECT feed, file_path, count(*) AS n_lines,
       count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'empty') AS n_empty,
       count(*) FILTER (verdict = 'shape') AS n_shape,
       count(*) FILTER (verdict = 'number') AS n_number,
       count(*) FILTER (verdict = 'time') AS n_time
FROM checked
GROUP BY ALL
"""


def _quality_metrics_sql(
    table: str,
    columns: str,
    direction: str = "NULL",
    volume: str = "NULL",
    price: str = "NULL",
    ts: str = "NULL",
) -> str:
    return f"""
SELECT '{table}' AS source_table, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})) AS n_repeats,
       count(*) FILTER ({columns.replace(",", " IS NULL OR")} IS NULL) AS n_with_null,
       count(*) FILTER ({direction} NOT IN ('Long', 'Short')) AS n_bad_direction,
       count(*) FILTER ({volume} < 0) AS n_bad_volume,
       count(*) FILTER (NOT (isfinite({price}::DOUBLE) AND {price} > 0)) AS n_bad_price,
       count(*) FILTER ({ts} IS NOT NULL AND {parse_timestamp_sql(f"{ts}::VARCHAR")} IS NULL) AS n_bad_ts
FROM {table}
"""


QUALITY_REPORT = "UNION ALL".join(
    [
        _quality_metrics_sql(
            "daily_holdings",
            "account_id, instrument_id, direction, volume, dt",
            "direction",
            "volume",
        ),
        _quality_metrics_sql(
            "opening_holdings",
            "account_id, instrument_id, direction, volume",
            "direction",
            "volume",
        ),
        _quality_metrics_sql(
            "daily_prices",
            "instrument_id, last_price, ts, dt",
            price="last_price",
            ts="ts",
        ),
        _quality_metrics_sql(
            "price_ticks", "instrument_id, last_price, ts", price="last_price", ts="ts"
        ),
        _quality_metrics_sql(
            "trades",
            "account_id, order_id, instrument_id, direction, offset_flag, trade_price, trade_volume, ts",
            direction="direction",
            volume="trade_volume",
            price="trade_price",
            ts="ts",
        ),
    ]
)

LATE_ROW_AUDIT = f"""
WITH {LIVE_FEED_CTES}
SELECT source_table, date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour_end, count(*) AS n_rows,
       count(*) FILTER (lag > 5) AS n_late, max(lag) AS max_lag_seconds
FROM (
    SELECT 'trades' AS source_table, ts, lag FROM {arrival_lag_sql("timed_trades")}
    UNION ALL
    SELECT 'price_ticks', ts, lag FROM {arrival_lag_sql("timed_ticks")}
)
GROUP BY ALL
"""
