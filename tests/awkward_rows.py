"""Synthetic edge-case rows covering nulls, ties, extreme values, malformed text and boundary timestamps."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

ACCOUNTS = [0, 1, 1, 1, 2, 3, -7, 2**40]
INSTRUMENTS = ["A.X"] * 4 + [f"I{number}.Y" for number in range(12)]
DAYS = ["2025-05-06", "2025-05-08", "2025-05-09", "2025-05-10", "2025-05-12"]
BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:58:00",
    "2025-05-08 14:00:00",
    "2025-05-09 09:30:00",
    "2025-05-09 09:58:00",
    "2025-05-09 10:00:00",
    "2025-05-09 15:00:00",
    "2025-05-09 23:58:00",
    "2025-05-10 00:00:00",
    "2025-05-12 09:31:00",
    "2025-05-13 11:00:00",
]
ARRIVAL_DELAYS = [-2, 0, 0, 0, 0.5, 1, 5, 6, 7, 3600, 3 * 86400]

EDGE_CASE_INSTRUMENTS = [
    None,
    "",
    "0",
    "a.x",
    " A.X",
    "B",
    "C.",
    "D.all",
    "E.none",
    "#F",
    "～.Z",
    "\U0001f600.Z",
]
QUOTED_INSTRUMENTS = ['G,"H"', '"', "I\\", "J\nK", "L\rM", "N\r\n", " "]
EDGE_CASE_DIRECTIONS = [None, "", "long", "Long ", "Long, covered", "多"]
EDGE_CASE_VOLUMES = [None, 0, -100, 2**31 - 1, -(2**31)]
EDGE_CASE_PRICES = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "0000-00-00 00:00:00",
    "2025-02-30 10:00:00",
    "2025-05-09 24:00:00",
    "2025-05-09 10:00:60",
    "2025-05-09T10:00:00",
    "2025-5-9 10:00:00",
    "2025-05-09 10:00:00 ",
    "2025-05-09 10:00:00\n",
    "2025-05-09 10:00:00.0",
    "２０２５-05-09 10:00:00",
]
EDGE_CASE_NUMBERS = [
    " 1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "-0",
    "007",
    "2147483648",
    "9" * 20,
    '"1,200"',
    "１",
]
EDGE_CASE_FIELDS = ["", '""', *EDGE_CASE_NUMBERS, 'a"']
EDGE_CASE_FILE_PATHS = [
    "dt=2025-05-09/_hidden.csv",
    "dt=2025-05-09/a b+c%20[1].csv",
    "dt=2025-05-10/x.csv",
    "no_day.csv",
]


class EdgeCaseRowGenerator:
    """Generate random edge-case rows. Prices are multiples of 0.25, so sums that should be zero are exactly zero."""

    def __init__(self, seed: int):
        self._random = Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        choice = self._random.choice
        tables = {
            "daily_holdings": [(*self._holding(), choice(DAYS)) for _ in range(400)],
            "daily_prices": [(*self._tick()[:-1], choice(DAYS)) for _ in range(250)],
            "opening_holdings": [self._holding() for _ in range(60)],
            "price_ticks": [self._tick() for _ in range(400)],
            "trades": [self._trade() for _ in range(300)],
        }
        with_duplicates = {
            name: rows + self._random.sample(rows, len(rows) // 5)
            for name, rows in tables.items()
        }
        lines = [
            self._line(name, row) for name, rows in tables.items() for row in rows[:60]
        ]
        lines += [
            ("unknown", "unknown/x.csv", ""),
            ("unknown", "unknown/x.csv", "1,A.X,Long,100"),
        ]
        return with_duplicates | {
            "feed_lines": [
                (-number, *line) for number, line in enumerate(lines, start=1)
            ]
        }

    def _mostly(self, typical_values: list, edge_cases: list) -> object:
        return self._random.choice(
            typical_values if self._random.random() < 0.85 else edge_cases
        )

    def _instrument(self) -> str | None:
        return self._mostly(INSTRUMENTS, EDGE_CASE_INSTRUMENTS + QUOTED_INSTRUMENTS)

    def _holding(self) -> tuple:
        direction = self._mostly(["Long", "Long", "Short"], EDGE_CASE_DIRECTIONS)
        return (
            self._mostly(ACCOUNTS, [None, 4]),
            self._instrument(),
            direction,
            self._mostly([100, 200], EDGE_CASE_VOLUMES),
        )

    def _tick(self) -> tuple:
        event_time = datetime.fromisoformat(
            self._random.choice(BOUNDARY_TIMESTAMPS)
        ) + timedelta(seconds=self._random.randint(-2, 1))
        arrived_at = event_time + timedelta(seconds=self._random.choice(ARRIVAL_DELAYS))
        price = self._mostly([0.25, 1.0, 2.0, 2.5, 40.0], EDGE_CASE_PRICES)
        return (
            self._instrument(),
            price,
            self._mostly([str(event_time)], EDGE_CASE_TIMESTAMPS),
            arrived_at,
        )

    def _trade(self) -> tuple:
        account, instrument, direction, volume = self._holding()
        _, price, event_time, arrived_at = self._tick()
        order = self._mostly(["O1", "O2"], [None, ""])
        offset = self._mostly(["Open", "Close"], [None])
        return (
            account,
            order,
            instrument,
            direction,
            offset,
            price,
            volume,
            event_time,
            arrived_at,
        )

    def _line(self, feed: str, row: tuple) -> tuple:
        values = row if feed == "opening_holdings" else row[:-1]
        texts = [
            "" if value is None else str(value).replace("\n", "\r") for value in values
        ]
        fields = [
            self._mostly(
                [text, '"{}"'.format(text.replace('"', '""'))], EDGE_CASE_FIELDS
            )
            for text in texts
        ]
        line = ",".join(fields)
        malformed_lines = [
            "",
            " ",
            f"{line},",
            f"{line}\r",
            line.replace(",", ";"),
            line[: len(line) // 2],
        ]
        return (
            feed,
            f"{feed}/{self._random.choice(EDGE_CASE_FILE_PATHS)}",
            self._mostly([line], malformed_lines),
        )


def write_archive(output_dir: Path, base: Path, seed: int = 0) -> None:
    """Copy the tables of the `base` archive to `output_dir`, appending edge-case rows to each."""
    for name, rows in EdgeCaseRowGenerator(seed).tables().items():
        base_table = pq.read_table(base / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row)) for row in rows], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
