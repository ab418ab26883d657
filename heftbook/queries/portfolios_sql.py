"""DuckDB reference SQL for the queries in `heftbook.queries.portfolios` that do not use a trained model."""

from heftbook.queries import REPORT_DAY
from heftbook.queries.shared_sql import DAILY_CTES, top_n_share_sql

SIMILAR_PORTFOLIOS = f"""
WITH members AS (
    SELECT account_id, instrument_id, count(*) OVER (PARTITION BY account_id) AS size
    FROM daily_holdings
    WHERE dt = '{REPORT_DAY}' AND account_id IS NOT NULL AND instrument_id IS NOT NULL AND volume > 0
    GROUP BY account_id, instrument_id
    QUALIFY size >= 5
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM members a JOIN members b ON a.instrument_id = b.instrument_id AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.size, b.size
HAVING 5 * n_shared >= 4 * (a.size + b.size - n_shared)
"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE {DAILY_CTES},
pairs AS ({SIMILAR_PORTFOLIOS}),
links AS (SELECT account_a AS a, account_b AS b FROM pairs UNION ALL SELECT account_b, account_a FROM pairs),
reach AS (
    SELECT a AS account_id, a AS reached FROM links
    UNION
    SELECT account_id, b FROM reach JOIN links ON reached = a
),
grouped AS (SELECT account_id, min(reached) AS group_id FROM reach GROUP BY account_id),
pooled AS (
    SELECT group_id, sum(volume)::BIGINT * close AS worth
    FROM row_values JOIN grouped USING (account_id)
    WHERE dt = '{REPORT_DAY}' AND volume > 0 AND close > 0
    GROUP BY group_id, instrument_id, close
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_accounts, group_weight
FROM grouped
LEFT JOIN (SELECT group_id, {top_n_share_sql("worth", 2)} AS group_weight FROM pooled GROUP BY group_id) USING (group_id)
"""

CROWDING_SCORES = f"""
WITH RECURSIVE {DAILY_CTES},
edges AS MATERIALIZED (
    SELECT account_id, instrument_id, worth / sum(worth) OVER (PARTITION BY account_id) AS weight,
           count(DISTINCT instrument_id) OVER () AS m
    FROM positions
    WHERE dt = '{REPORT_DAY}'
),
scores AS (
    SELECT 0 AS pass, instrument_id, count(*) AS n_holders, 1 / m AS score FROM edges GROUP BY instrument_id, m
    UNION ALL
    SELECT pass + 1, instrument_id, count(*), 0.15 / m + 0.85 * sum(received * weight)
    FROM (
        SELECT pass, account_id, sum(score / n_holders) AS received
        FROM scores JOIN edges USING (instrument_id)
        WHERE pass < 20
        GROUP BY ALL
    )
    JOIN edges USING (account_id)
    GROUP BY pass, instrument_id, m
)
SELECT instrument_id, n_holders, score FROM scores WHERE pass = 20
"""
