"""Event-time utilities.

All feeds use the same clock, with no time zone or daylight saving, which is interpreted as UTC.
These functions use epoch arithmetic, so results do not depend on the session time zone. Durations
are whole seconds throughout the library.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.evaluation import with_pushdown_barrier

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

# Feed timestamp format: yyyy-MM-dd HH:mm:ss, ASCII digits only. Year 0000 is not a valid calendar year.
TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


class Period(NamedTuple):
    """Tumbling periods of `length` seconds, with boundaries shifted `offset` seconds from epoch alignment."""

    length: int
    offset: int = 0

    def start_of[Seconds: (int, Column)](self, epoch_second: Seconds) -> Seconds:
        """Return the start of the period that contains `epoch_second`."""
        return (
            epoch_second
            - ((epoch_second - self.offset) % self.length + self.length) % self.length
        )


def epoch_seconds(text: str) -> int:
    """Convert a string such as `2025-01-31 09:30:00` to epoch seconds."""
    return int(
        datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC).timestamp()
    )


def time_literal(text: str) -> Column:
    """Convert a string such as `2025-01-31 09:30:00` to a timestamp literal."""
    return F.timestamp_seconds(F.lit(epoch_seconds(text)))


def parse_time(text: Column) -> Column:
    """Parse a string column as a timestamp. Return null unless it is a valid timestamp in the feed format."""
    since_epoch = text.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return F.when(
        text.rlike(TIME_PATTERN), F.timestamp_seconds(since_epoch.cast("bigint"))
    )


def format_time(ts: Column | str) -> Column:
    """Format a timestamp in the feed format, including fractional seconds if present."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(ts)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse the string column `ts` as a timestamp and drop rows where it is invalid."""
    return df.withColumn("ts", with_pushdown_barrier(parse_time(F.col("ts")))).filter(
        "ts IS NOT NULL"
    )


def floor_seconds(seconds: Column, duration: int) -> Column:
    """Round epoch seconds down to a multiple of `duration`."""
    return seconds - F.pmod(seconds, F.lit(duration))


def window_start(ts: Column | str, duration: int) -> Column:
    """Return the start of the tumbling window of `duration` seconds that contains `ts`."""
    return F.timestamp_seconds(floor_seconds(F.unix_seconds(ts), duration))


def window_end(ts: Column | str, duration: int) -> Column:
    """Return the exclusive end of the tumbling window of `duration` seconds that contains `ts`."""
    return F.timestamp_seconds(floor_seconds(F.unix_seconds(ts), duration) + duration)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_around(ts: Column | str, max_offset: int) -> Column:
    """Return an array of the epoch seconds within `max_offset` seconds of `ts`, inclusive."""
    epoch_second = F.unix_seconds(ts)
    return F.sequence(epoch_second - max_offset, epoch_second + max_offset)


def date_of(ts: Column | str) -> Column:
    """Return the date of `ts` in feed time (UTC)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def format_day(ts: Column | str) -> Column:
    """Format the date of `ts` as a partition value, yyyy-MM-dd."""
    return date_of(ts).cast("string")
