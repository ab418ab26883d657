r"""Render turns as training text with a loss mask, and parse them back, using only Spark SQL.

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. To prevent control token injection, `<` and `|` in a
text are escaped with an extra backslash when separated by zero or more backslashes. All other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chat(
    conversations: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render `turns` (role, text) as `formatted`, and add its `loss_mask`.

    The mask is the formatted text split into segments (`text`, `in_loss`) that can be tokenized
    separately. Only text from `trained_roles` contributes to the loss; markers and all other text are masked out.

    A null text or role is treated as an empty string. Empty `turns` yield an empty string, and null `turns`
    yield null. Rows are rendered independently and in full, so duplicates get identical results.
    Other columns are preserved unless overwritten by an output column. Empty input yields empty output.
    """

    def to_segments(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.array(
            _segment_struct(
                F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")),
                F.lit(False),
            ),
            _segment_struct(_escape(text), role.isin(*trained_roles)),
            _segment_struct(F.lit(TURN_END), F.lit(False)),
        )

    masked = conversations.withColumn(
        "loss_mask", F.flatten(F.transform("turns", to_segments))
    )
    return masked.withColumn("formatted", F.array_join(F.col("loss_mask")["text"], ""))


def parse_chat(formatted: Column | str) -> Column:
    """Parse formatted text back into turns (role, text)."""

    def parse_turn(rendered: Column) -> Column:
        role_and_text = F.split(F.substr(rendered, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            _unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def loss_text(loss_mask: Column | str) -> Column:
    """Concatenate the unescaped text of all `in_loss` segments, in order and without a separator."""
    loss_segments = F.filter(loss_mask, lambda segment: segment["in_loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: _unescape(segment["text"])), ""
    )


def _segment_struct(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")
