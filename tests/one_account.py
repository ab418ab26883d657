"""Test data for one account trading four instruments on one day, small enough to verify by hand."""

DAY = "2025-05-09"
SESSION_OPEN = f"{DAY} 09:30:00"
FIRST = "000001.SZE"
SECOND = "000002.SZE"
THIRD = "000003.SZE"
FOURTH = "000004.SZE"

# Input rows, following their feed schemas.
OPENING = [(1, FIRST, "Long", 1000), (1, SECOND, "Long", 500), (1, THIRD, "Long", 200)]
TRADES = [
    (1, "O0001", FIRST, "Short", "Close", 10, 300, f"{DAY} 10:00:00"),
    (1, "O0001", FIRST, "Short", "Close", 10.5, 200, f"{DAY} 10:01:00"),
    (1, "O0002", FIRST, "Long", "Open", 11, 500, f"{DAY} 10:02:00"),
    (1, "O0003", SECOND, "Short", "Close", 5, 200, f"{DAY} 11:00:00"),
    (1, "O0004", THIRD, "Short", "Close", 2, 200, f"{DAY} 11:05:00"),
    (1, "O0005", FOURTH, "Long", "Open", 6, 400, f"{DAY} 11:05:00"),
]
CLOSES = [
    (instrument, price, f"{DAY} 15:00:00")
    for instrument, price in [(FIRST, 10), (SECOND, 5), (THIRD, 2), (FOURTH, 6)]
]
TICKS = [
    (instrument, price, ts) for _, _, instrument, _, _, price, _, ts in TRADES
] + CLOSES
CLOSING_HOLDINGS = [
    (1, FIRST, "Long", 1000),
    (1, SECOND, "Long", 300),
    (1, THIRD, "Long", 0),
    (1, FOURTH, "Long", 400),
]

# The closing holdings have market values of 10,000, 1,500, 0 and 2,400.
DAILY_REPORT = [(DAY, 1, 12_400 / 13_900, 13_900.0)]

# Per hourly window end: the mean weight of a top instrument and the sum of the per-minute market values.
HOURLY_REPORT = [
    (1, f"{DAY} 10:00:00", None, None),
    (1, f"{DAY} 11:00:00", 1.0, 7_000 + 5_250 + 56 * 11_000.0),
    (1, f"{DAY} 12:00:00", 60 / 224, 2 * 11_000 + 5 * 12_500 + 53 * 14_900.0),
    *[(1, f"{DAY} {hour}:00:00", 0.25, 60 * 14_900.0) for hour in range(13, 24)],
    (1, "2025-05-10 00:00:00", 0.25, 60 * 14_900.0),
    (1, "2025-05-10 01:00:00", 0.25, 2 * 14_900.0),
]
