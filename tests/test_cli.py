"""Tests for every CLI command, using one trading day of a single account."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heftbook.cli import build_parser, main
from heftbook.session import session_settings, get_shared_folder
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    OPENING_HOLDINGS,
    PRICE_TICKS,
    TRADES,
)
from tests import one_account
from tests.comparison import assert_rows
from tests.inputs import make_arrow_table, write_lines
from tests.one_account import DAY, SESSION_OPEN
from tests.test_tables import list_files


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command, passing keyword arguments as options."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        shared_folder = Path(get_shared_folder(spark))
        files_before = list_files(shared_folder)
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([*args, *flags])
        assert (
            list_files(shared_folder) <= files_before
        ), "the command left intermediate results behind"

    return run_command


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def stored(spark, output):
    """Return a function that reads an output table, assuming it has a single commit."""
    return lambda name=".": spark.read.parquet(str(output / name)).drop("commit")


@pytest.fixture
def day_folders(tmp_path):
    write_lines(tmp_path / "holdings" / f"dt={DAY}", one_account.CLOSING_HOLDINGS)
    write_lines(tmp_path / "prices" / f"dt={DAY}", one_account.CLOSES)
    return {"holdings": tmp_path / "holdings", "prices": tmp_path / "prices"}


@pytest.fixture
def live_folders(tmp_path):
    write_lines(tmp_path / "opening", one_account.OPENING)
    write_lines(tmp_path / "trades" / f"dt={DAY}", one_account.TRADES)
    write_lines(tmp_path / "ticks", one_account.TICKS)
    return {name: tmp_path / name for name in ("opening", "trades", "ticks")}


@pytest.fixture
def archive(tmp_path):
    tables = {
        DAILY_HOLDINGS: [(*row, DAY) for row in one_account.CLOSING_HOLDINGS],
        DAILY_PRICES: [(*row, DAY) for row in one_account.CLOSES],
        OPENING_HOLDINGS: one_account.OPENING,
        PRICE_TICKS: [(*row, row[-1]) for row in one_account.TICKS],
        TRADES: [(*row, row[-1]) for row in one_account.TRADES],
    }
    for feed, rows in tables.items():
        pq.write_table(
            make_arrow_table(feed.archive_schema, rows),
            tmp_path / f"{feed.name}.parquet",
        )
    return tmp_path


def test_daily_report_prints_or_writes_output(run, day_folders, output, stored, capsys):
    run("daily-report", **day_folders, day=DAY)
    assert (
        capsys.readouterr().out
        == f"dt,account_id,top_n_weight,market_value\n{DAY},1,0.8920863309352518,13900.0\n"
    )

    run("daily-report", **day_folders, day=DAY, top_n=1, output=output)
    assert_rows(stored().drop("dt"), [(1, 10_000 / 13_900, 13_900.0)])


def test_live_hourly_writes_and_prints_both_outputs(
    run, live_folders, output, stored, capsys
):
    run(
        "live-hourly",
        "--final",
        **live_folders,
        output=output,
        session_open=SESSION_OPEN,
    )

    assert_rows(
        stored("weights").join(stored("market_values"), ["account_id", "ts"]),
        one_account.HOURLY_REPORT,
    )
    stdout = capsys.readouterr().out
    assert "weight_top10" in stdout
    assert f"1,{DAY} 11:00:00,628250.0" in stdout


def test_prints_all_rows_unless_row_limit_is_set(run, day_folders, capsys):
    write_lines(
        day_folders["holdings"] / f"dt={DAY}",
        [(n, one_account.FIRST, "Long", 1) for n in range(2, 151)],
    )

    for options, n_rows in ({}, 150), ({"rows": 3}, 3):
        run("daily-report", **day_folders, day=DAY, **options)
        printed_lines = capsys.readouterr().out.splitlines()[1:]
        assert [int(line.split(",")[1]) for line in printed_lines] == list(
            range(1, n_rows + 1)
        )


@pytest.mark.parametrize(
    ("command", "table", "market_value"),
    [
        (["live-hourly"], "market_values", 60 * 14_900),
        (["live-figure", "current-concentration"], "accounts", 13_900),
    ],
)
def test_live_jobs_quarantine_malformed_lines(
    run, live_folders, output, stored, command, table, market_value
):
    # Synthetic malformed lines, plus an offsetting buy and sell, one of which has a non-finite price.
    def make_trade_line(direction, price):
        return f"1,O,{one_account.FIRST},{direction},Open,{price},7,{DAY} 10:02:00"

    malformed = [
        (make_trade_line("Long", 1) + ",x,y", "shape"),
        (make_trade_line("Long", "N/A"), "number"),
        ("1,O", "shape"),
    ]
    write_lines(
        live_folders["trades"],
        [
            *[line for line, _ in malformed],
            make_trade_line("Long", "NaN"),
            make_trade_line("Short", ""),
        ],
    )

    run(*command, "--final", **live_folders, output=output, session_open=SESSION_OPEN)

    assert_rows(stored("quarantine").select("raw_line", "reason"), malformed)
    assert stored(table).groupBy().max("market_value").first()[0] == market_value


def test_close_days_prints_report_and_writes_holdings(run, archive, output, capsys):
    run("close-days", archive=archive, output=output, opening_day=DAY)

    assert capsys.readouterr().out.splitlines()[1:] == [
        ",".join(map(str, row)) for row in one_account.DAILY_REPORT
    ]
    written_lines = [
        line
        for part_file in output.glob(f"holdings/*/dt={DAY}/*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(written_lines) == [
        ",".join(map(str, row)) for row in one_account.CLOSING_HOLDINGS if row[-1]
    ]


def test_advance_clock_closes_live_figure_windows(run, live_folders, output, stored):
    run("advance-clock", output=output, until=f"{DAY} 16:00:00")
    run(
        "live-figure",
        "window-values",
        **live_folders,
        output=output,
        session_open=SESSION_OPEN,
    )

    assert_rows(
        stored("table"),
        [(1, ts, value) for _, ts, _, value in one_account.HOURLY_REPORT[:7]],
    )


def test_hourly_replay(run, archive, output, stored):
    run("hourly-replay", archive=archive, output=output, session_open=SESSION_OPEN)

    assert_rows(
        stored("weights").drop("dt"), [row[:3] for row in one_account.HOURLY_REPORT]
    )


def test_checked_report_backfill_and_restate_match_daily_report(
    run, day_folders, archive, output, stored
):
    run("checked-report", **day_folders, days=DAY, output=output / "checked")
    run("backfill", archive=archive, first_day=DAY, output=output / "history")
    run("restate", archive=archive, day=DAY, output=output / "restated")

    for table in ("checked/report", "history", f"restated/{DAY}"):
        metrics_df = stored(table).select("account_id", "top_n_weight", "market_value")
        assert_rows(metrics_df, [row[1:] for row in one_account.DAILY_REPORT])


def test_roll_forward_exports_closing_holdings(run, archive, output, tmp_path):
    run("roll-forward", archive=archive, output=output, export=tmp_path / "next")

    exported_lines = [
        line
        for part_file in tmp_path.glob("next/*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(exported_lines) == [
        ",".join(map(str, row)) for row in one_account.CLOSING_HOLDINGS if row[-1]
    ]


def test_price_history(run, archive, output, stored):
    run("price-history", archive=archive, output=output)

    current_prices_df = (
        stored("versions")
        .filter("valid_to IS NULL")
        .select("instrument_id", "last_price")
    )
    assert_rows(current_prices_df, [row[:2] for row in one_account.CLOSES])


def test_load_commands_ingest_feeds(run, day_folders, live_folders, output, stored):
    run(
        "load-days",
        "daily_holdings",
        source=day_folders["holdings"],
        output=output / "holdings",
    )
    run(
        "load-stream", "trades", source=live_folders["trades"], output=output / "trades"
    )
    run(
        "load-opening",
        source=live_folders["opening"],
        output=output / "opening",
        session_open=SESSION_OPEN,
    )

    assert_rows(stored("holdings/table").drop("dt"), one_account.CLOSING_HOLDINGS)
    assert_rows(stored("trades/table"), one_account.TRADES)
    assert_rows(
        stored("opening/table"), [(*row, SESSION_OPEN) for row in one_account.OPENING]
    )


def test_report_command_runs_named_report(run, archive, output, stored):
    run("report", "daily_closing_prices", archive=archive, output=output)

    assert_rows(
        stored().select("instrument_id", "last_price", "ts"), one_account.CLOSES
    )


@pytest.mark.parametrize(
    "wrong", ["--day=2025-02-30", "--top-n=0", "--conf=spark.master"]
)
def test_invalid_options_are_rejected_before_spark_starts(wrong, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["daily-report", "--holdings=a", "--prices=b", f"--day={DAY}", wrong]
        )

    assert f"argument {wrong.partition('=')[0]}" in capsys.readouterr().err
