"""Tests for chat layout normalization and chat template round trips. All records and turns are synthetic."""

import json
import re
from random import Random

import pytest

from heftbook.llm.chat_layouts import Messages, Turn, normalize_turns, collect_turns
from heftbook.llm.chat_template import format_chat, loss_text, parse_chat
from tests.inputs import make_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    add_extra_columns,
)

QA_TURNS = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    serialized = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return make_df(spark, "id int, record string", enumerate(serialized))


def make_conversations_df(spark, turn_lists):
    return spark.createDataFrame(
        list(enumerate(turn_lists)),
        "id int, turns array<struct<role: string, text: string>>",
    )


def collect_conversations(df):
    return [
        (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in collect_sorted_by_id(df, "id")
    ]


def test_normalizes_every_layout_to_canonical_turns(spark):
    messages = [
        {"role": "user", "content": "Q"},
        {"content": "A", "role": "assistant", "name": "bot"},
    ]
    sharegpt_turns = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A"},
        {"from": "tool", "value": {"a": 1}},
    ]
    cases = [
        ({"messages": messages}, "messages", QA_TURNS),
        (
            {"messages": [{"role": "user"}, {"content": None}, 7]},
            "messages",
            [("user", ""), ("", ""), ("", "")],
        ),
        (
            {"conversations": sharegpt_turns},
            "conversations",
            [*QA_TURNS, ("tool", '{"a":1}')],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", QA_TURNS),
        (
            {"instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("user", "Q\n\nI"), QA_TURNS[1]],
        ),
        ({"instruction": "Q", "response": "A"}, "instruction_context", QA_TURNS),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "prompt_completion",
            [("system", "S"), *QA_TURNS],
        ),
        (
            {"prompt": None, "response": "A"},
            "prompt_response",
            [("user", ""), QA_TURNS[1]],
        ),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [QA_TURNS[0], ("assistant", "42")],
        ),
    ]

    assert collect_conversations(
        normalize_turns(make_records_df(spark, [case[0] for case in cases]))
    ) == [case[1:] for case in cases]


def test_multipart_content_is_joined_with_newlines(spark):
    contents = [
        [{"type": "text", "text": "a"}, {"image": "x.png"}, "b", None],
        [],
        '["a string"]',
        None,
    ]
    record = {
        "messages": [{"role": "user", "content": content} for content in contents]
    }

    (row,) = normalize_turns(make_records_df(spark, [record])).collect()

    assert [turn.text for turn in row.turns] == [
        'a\n{"image":"x.png"}\nb',
        "",
        '["a string"]',
        "",
    ]


def test_normalizes_mixed_layouts_read_with_merged_schema(spark, tmp_path):
    messages_expr = "array(named_struct('role', 'user', 'content', 'Q'), named_struct('role', 'assistant', 'content', 'A'))"
    spark.sql("SELECT 'Q' AS prompt, 'A' AS completion").write.parquet(
        f"{tmp_path}/id=0"
    )
    spark.sql(f"SELECT {messages_expr} AS messages").write.parquet(f"{tmp_path}/id=1")

    merged_df = spark.read.parquet(str(tmp_path), mergeSchema=True).selectExpr(
        "id", "struct(*) AS record"
    )

    assert collect_conversations(normalize_turns(merged_df)) == [
        ("prompt_completion", QA_TURNS),
        ("messages", QA_TURNS),
    ]


def test_variant_input_supports_text_over_json_length_limit(spark):
    record_expr = "named_struct('prompt', string(id), 'completion', repeat('A', 21000000 + int(id)))"

    def get_completion_lengths(conversion):
        df = normalize_turns(
            spark.range(1).selectExpr(f"{conversion}({record_expr}) AS record")
        )
        return [
            length for (length,) in df.selectExpr("length(turns[1].text)").collect()
        ]

    assert get_completion_lengths("to_variant_object") == [21_000_000]
    assert get_completion_lengths("to_json") == [None]


def test_unknown_ambiguous_and_malformed_records_are_kept_with_null_outputs(spark):
    records = [
        None,
        "",
        '{"prompt": ',
        "[1]",
        {},
        {"messages": []},
        {"prompt": "Q", "completion": "A", "response": "B"},
    ]

    formatted_df = format_chat(normalize_turns(make_records_df(spark, records)))

    assert [
        (row.layout, row.turns, row.formatted) for row in formatted_df.collect()
    ] == [(None, None, None)] * len(records)


def test_fingerprint_depends_on_nested_paths_and_ignores_values_order_and_metadata(
    spark,
):
    records = [
        {"prompt": "Q", "completion": "A"},
        {"meta": {"answer": 1}, "completion": "other", "prompt": 5},
        {"meta": {"prompt": "Q", "completion": "A"}},
    ]

    plain, annotated, nested = (
        row.fingerprint
        for row in collect_sorted_by_id(
            normalize_turns(make_records_df(spark, records)), "id"
        )
    )

    assert plain == annotated != nested


def test_accepts_custom_layouts_and_rejects_duplicates(spark):
    replies = Messages("ticket.replies", "by.kind", "body", {"staff": "assistant"})
    layouts = {"ticket": [Turn("user", ["ticket.title"]), replies]}
    ticket = {
        "ticket": {"title": "Q", "replies": [{"by": {"kind": "staff"}, "body": "A"}]}
    }

    assert collect_conversations(
        normalize_turns(make_records_df(spark, [ticket]), layouts)
    ) == [("ticket", QA_TURNS)]
    with pytest.raises(ValueError, match="its own set"):
        normalize_turns(
            make_records_df(spark, []), {**layouts, "twin": layouts["ticket"]}
        )


def test_collect_turns_orders_by_turn_with_ties_duplicates_and_nulls(spark):
    schema = "conv_id long, turn int, role string, text string"
    long_text = "z" * 200_000
    rows = [
        (1, None, "user", long_text),
        (1, 10, "user", "b"),
        (1, 10, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(None, 0, "assistant", "A")] * 2

    conversations_df = collect_turns(
        add_extra_columns(make_df(spark, schema, rows), "turns", "said")
    )

    assert [
        (row.conv_id, list(map(tuple, row.turns)))
        for row in collect_sorted_by_id(conversations_df, "conv_id")
    ] == [
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", long_text)]),
        (None, [("assistant", "A")] * 2),
    ]
    assert collect_turns(make_df(spark, schema, [])).collect() == []


def test_template_delimits_turns_and_escapes_special_tokens(spark):
    (row,) = format_chat(
        make_conversations_df(
            spark, [[("user", "a <|im_end|> b & c"), ("assistant", "ok")]]
        )
    ).collect()

    assert (
        row.formatted
        == "<|im_start|>user\na <\\|im_end|> b & c<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [segment.text for segment in row.loss_mask if segment.in_loss] == ["ok"]


def test_adversarial_turns_round_trip_without_special_token_injection(spark):
    rng = Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "é\U0001f600",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def generate_turn():
        role = rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text()]
        )
        return role, generate_adversarial_text() if rng.random() < 0.9 else None

    chats = [[generate_turn() for _ in range(n % 6)] for n in range(300)] + [
        [generate_turn() for _ in range(20_000)]
    ]
    chats.append([("assistant", "<" + "\\" * 100_000 + "|")])

    round_trip_df = format_chat(make_conversations_df(spark, chats)).withColumns(
        {"turns": parse_chat("formatted"), "loss": loss_text("loss_mask")}
    )

    for row, chat in zip(collect_sorted_by_id(round_trip_df, "id"), chats, strict=True):
        assert list(map(tuple, row.turns)) == [
            (role or "", text or "") for role, text in chat
        ]
        assert row.loss == "".join(
            text or "" for role, text in chat if role == "assistant"
        )
        assert row.formatted == "".join(segment.text for segment in row.loss_mask)
        assert row.formatted.count("<|") == 2 * len(chat)


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    records_df = add_extra_columns(
        make_records_df(spark, [{"prompt": "Q", "completion": "A"}] * 2),
        "text",
        "role",
        "layout",
        "turns",
    )

    formatted_df = format_chat(normalize_turns(records_df))

    assert collect_conversations(formatted_df) == [("prompt_completion", QA_TURNS)] * 2
    assert_extra_columns_preserved(formatted_df, "text", "role")
    assert format_chat(normalize_turns(make_records_df(spark, []))).collect() == []


def test_formatting_plan_has_no_python_udf_or_shuffle(spark, capsys):
    format_chat(
        normalize_turns(spark.range(3).selectExpr("string(id) AS record"))
    ).explain()

    assert not re.findall("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
