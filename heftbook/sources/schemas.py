"""Explicit schemas for the five feeds. Schema inference is never used."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSITION_KEY = ("account_id", "instrument_id")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` added, overriding the types of any that already exist."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


@dataclass(frozen=True)
class Feed:
    """A feed of headerless CSV files.

    `fields` lists the CSV columns in order, with the event time `ts` as a string. A `daily` feed is
    partitioned into `dt=DAY` folders, and its rows include the partition column. A `live` feed is
    archived with each row's arrival time.
    """

    name: str
    fields: StructType
    daily: bool = False
    live: bool = False

    @property
    def row_schema(self) -> StructType:
        """The schema of the feed as read from its folder."""
        return (
            extend_schema(self.fields, dt=StringType()) if self.daily else self.fields
        )

    @property
    def archive_schema(self) -> StructType:
        """The schema of the feed's archive table."""
        return (
            extend_schema(self.row_schema, arrived_at=TimestampType())
            if self.live
            else self.row_schema
        )

    @property
    def checked_fields(self) -> StructType:
        """The schema of a validated record, with `ts` parsed as a timestamp."""
        return (
            extend_schema(self.fields, ts=TimestampType())
            if "ts" in self.fields.names
            else self.fields
        )


class SessionFeeds(NamedTuple):
    """The three feeds required for intraday valuation, as batch or streaming DataFrames."""

    opening: DataFrame
    trades: DataFrame
    ticks: DataFrame


_HOLDING_SCHEMA = build_schema(
    account_id=LongType(),
    instrument_id=StringType(),
    direction=StringType(),
    volume=IntegerType(),
)
_QUOTE_SCHEMA = build_schema(
    instrument_id=StringType(), last_price=DoubleType(), ts=StringType()
)
_FILL_SCHEMA = build_schema(
    account_id=LongType(),
    order_id=StringType(),
    instrument_id=StringType(),
    direction=StringType(),
    offset_flag=StringType(),
    trade_price=DoubleType(),
    trade_volume=IntegerType(),
    ts=StringType(),
)

DAILY_HOLDINGS = Feed("daily_holdings", _HOLDING_SCHEMA, daily=True)
DAILY_PRICES = Feed("daily_prices", _QUOTE_SCHEMA, daily=True)
OPENING_HOLDINGS = Feed("opening_holdings", _HOLDING_SCHEMA)
PRICE_TICKS = Feed("price_ticks", _QUOTE_SCHEMA, live=True)
TRADES = Feed("trades", _FILL_SCHEMA, live=True)

FEEDS = {
    feed.name: feed
    for feed in (DAILY_HOLDINGS, DAILY_PRICES, OPENING_HOLDINGS, PRICE_TICKS, TRADES)
}

# Raw lines of delivered files, as archived by the receiver before parsing.
FEED_LINES_SCHEMA = build_schema(
    line_id=LongType(), feed=StringType(), file_path=StringType(), raw_line=StringType()
)
