"""Predefined reports over an archive directory (see `heftbook.sources.archive`).

Each report is a function that takes `(spark, data_dir)` and returns a DataFrame. Each module has a
`*_sql` counterpart with equivalent DuckDB SQL, and the tests verify that their results match.
"""

from heftbook.plans.intraday import IntradaySettings

# Default report date and session settings.
REPORT_DAY = "2025-05-09"
SESSION_OPEN = f"{REPORT_DAY} 09:30:00"
NEXT_SESSION_OPEN = "2025-05-12 09:30:00"
SESSION = IntradaySettings(SESSION_OPEN)
