from pyspark.sql import functions as F

from heftbook.functions.amounts import finite_or_null, signed_volume
from heftbook.functions.csv_lines import parse_lines
from heftbook.functions.times import (
    HOUR,
    format_day,
    parse_time,
    window_end,
    window_start,
    with_event_time,
)
from heftbook.sources.schemas import DAILY_HOLDINGS, PRICE_TICKS
from tests.awkward_rows import EDGE_CASE_TIMESTAMPS
from tests.comparison import assert_rows
from tests.inputs import make_df


def test_only_valid_timestamps_in_exact_format_are_parsed(spark):
    # The last timestamp falls in a DST gap in the test session's time zone.
    valid = [
        "1969-12-31 23:59:59",
        "2024-02-29 00:00:00",
        "9999-12-31 23:59:59",
        "2025-10-05 02:30:00",
    ]
    raw_df = make_df(
        spark,
        "ts string",
        [(text,) for text in [*valid, *EDGE_CASE_TIMESTAMPS, "2025-02-29 00:00:00"]],
    )

    assert_rows(with_event_time(raw_df), [(text,) for text in valid])
    assert_rows(
        raw_df.select(parse_time(F.col("ts")).alias("time")).dropna(),
        [(text,) for text in valid],
    )


def test_boundary_timestamp_starts_new_window_and_day(spark):
    df = make_df(
        spark, "ts timestamp", [("1969-12-31 23:59:59",), ("2025-05-10 00:00:00",)]
    )

    assert_rows(
        df.select(window_start("ts", HOUR), window_end("ts", HOUR), format_day("ts")),
        [
            ("1969-12-31 23:00:00", "1970-01-01 00:00:00", "1969-12-31"),
            ("2025-05-10 00:00:00", "2025-05-10 01:00:00", "2025-05-10"),
        ],
    )


def test_signed_volume_requires_exact_long_or_short_direction(spark):
    cases = [
        ("Long", 5, 5),
        ("Short", 5, -5),
        ("Short", -(2**31), 2**31),
        ("long", 5, 0),
        (None, 5, 0),
    ]
    df = make_df(spark, "direction string, volume int", cases)

    assert_rows(df.withColumn("signed", signed_volume("volume")), cases)


def test_non_finite_prices_become_null(spark):
    prices = make_df(
        spark,
        "price double",
        [(float(text),) for text in ("nan", "inf", "-inf", "0", "-1")],
    )

    assert_rows(
        prices.select(finite_or_null("price")),
        [(-1.0,), (0.0,), (None,), (None,), (None,)],
    )


def test_parse_lines_reports_first_matching_reject_reason(spark):
    # Synthetic malformed lines.
    cases = [
        ("A,1.5,2025-05-09 10:00:00", None),
        (",,", None),
        ('"A,B","-2",""', None),
        ("", "empty"),
        (" ", "shape"),
        ("A;1.5;2025-05-09 10:00:00", "shape"),
        ("A,x,y,", "shape"),
        ('"A,1.5,', "shape"),
        ("instrument_id,last_price,ts", "number"),
        ("A,NaN,", "number"),
        ("A,1e3,", "number"),
        ("A, 1,", "number"),
        (f"A,{'9' * 400},", "number"),
        ("A,1,2025-02-30 10:00:00", "time"),
    ]
    parsed = parse_lines(
        make_df(spark, "raw_line string", cases), PRICE_TICKS.checked_fields
    )

    assert_rows(parsed.select("raw_line", "reason"), cases)


def test_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    lines = [
        '"4294967296"," a ""b"", c",多,-2147483648',
        '007,"",Long ,',
        "1,A,Long,2147483648",
    ]
    parsed = parse_lines(
        make_df(spark, "raw_line string", [(line,) for line in lines]),
        DAILY_HOLDINGS.checked_fields,
    )

    assert_rows(
        parsed.drop("raw_line"),
        [
            (2**32, ' a "b", c', "多", -(2**31), None),
            (7, None, "Long ", None, None),
            (1, "A", "Long", None, "number"),
        ],
    )
