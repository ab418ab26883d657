from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heftbook.plans.intraday import IntradaySettings
from heftbook.sources.schemas import OPENING_HOLDINGS, PRICE_TICKS, TRADES, SessionFeeds
from heftbook.streaming import valuation
from heftbook.streaming.replay import Replay
from tests.comparison import assert_rows
from tests.inputs import ManualStreamSource, make_df

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


@pytest.fixture
def untuned(spark):
    original_value = spark.conf.get(TIMESTAMP_TYPE_KEY)
    spark.conf.unset(TIMESTAMP_TYPE_KEY)
    yield spark
    spark.conf.set(TIMESTAMP_TYPE_KEY, original_value)


def test_job_writes_int64_timestamps_and_preserves_session_config(untuned, tmp_path):
    ts = "2025-05-09 23:58:30"
    trades = make_df(untuned, TRADES, [(1, "O", "A", "Long", "Open", 1.0, 2, ts, ts)])
    ticks = make_df(untuned, PRICE_TICKS, [("A", 3.0, ts, ts)])
    opening = ManualStreamSource(untuned, tmp_path / "opening", OPENING_HOLDINGS.fields)
    replay = Replay.in_event_order(trades, ticks, deliveries=1)
    feeds = SessionFeeds(opening.stream, replay.stream(trades), replay.stream(ticks))

    snapshots = replay.drive(
        valuation.live_snapshots(feeds, replay.job_folder, IntradaySettings(ts))
    )

    assert_rows(
        snapshots,
        [(1, "A", "2025-05-09 23:59:00", 6.0), (1, "A", "2025-05-10 00:00:00", 6.0)],
    )
    files = Path(replay.job_folder, "table").rglob("*.parquet")
    assert {pq.ParquetFile(file).schema.column(2).physical_type for file in files} == {
        "INT64"
    }
    assert untuned.conf.get(TIMESTAMP_TYPE_KEY, None) is None
