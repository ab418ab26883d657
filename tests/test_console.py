from unittest.mock import Mock

from pyspark.sql import functions as F

from heftbook.sources import console


def test_large_dataframe_prints_in_ordered_batches(spark, monkeypatch):
    mock_print = Mock()
    monkeypatch.setattr(console, "print", mock_print, raising=False)

    console.print_rows(
        spark.range(30_000)
        .repartitionByRange(4, F.desc("id"))
        .sortWithinPartitions(F.desc("id"))
    )

    printed_batches = [call.args[0] for call in mock_print.call_args_list]
    assert "\n".join(printed_batches).split("\n") == [
        "id",
        *map(str, reversed(range(30_000))),
    ]
    assert len(printed_batches) < 20


def test_empty_dataframe_prints_only_header(spark, capsys):
    console.print_rows(spark.range(0))

    assert capsys.readouterr().out == "id\n"
