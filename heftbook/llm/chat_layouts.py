"""Normalize nested prompt, instruction and message layouts into canonical turns, using only Spark SQL.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].role`. Only paths required
by at least one layout are hashed, so key order, metadata and optional fields do not affect it. Each layout
is fingerprinted by its own required paths and converts the records with a matching fingerprint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from heftbook.functions.evaluation import with_pushdown_barrier
from heftbook.llm.columns import temp_column_name


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed `role`, whose text is the given fields joined by blank lines.

    Missing or empty optional fields are skipped. The turn is omitted if no fields remain.
    """

    role: str
    required: Sequence[str] = ()
    optional: Sequence[str] = ()

    @property
    def paths(self) -> list[str]:
        return list(self.required)

    def turns(self, record: Column) -> Column:
        required = [_text_at(record, path) for path in self.required]
        optional = [
            F.nullif(_text_at(record, path), F.lit("")) for path in self.optional
        ]
        turns = F.array(
            _turn_struct(F.lit(self.role), F.concat_ws("\n\n", *required, *optional))
        )
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at `path`, with role names mapped through `aliases`.

    If `part_text` is set, a text may also be an array of parts. Each part becomes one line: its `part_text`
    field, or the whole part if that field is missing.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    @property
    def paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            if self.aliases:
                aliases = F.create_map(
                    *[F.lit(name) for pair in self.aliases.items() for name in pair]
                )
                role = F.coalesce(F.try_element_at(aliases, role), role)
            return _turn_struct(role, self._text_of(message))

        return F.transform(_elements_at(record, self.path), to_turn)

    def _text_of(self, message: Column) -> Column:
        if self.part_text is None:
            return _text_at(message, self.text)

        def extract_part_text(part: Column) -> Column:
            return F.coalesce(
                *[
                    F.try_variant_get(part, path, "string")
                    for path in (f"$.{self.part_text}", "$")
                ]
            )

        lines = F.transform(_elements_at(message, self.text), extract_part_text)
        return F.coalesce(F.array_join(lines, "\n"), _text_at(message, self.text))


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", optional=["system"])
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, Messages("messages", "role", "content", part_text="text")],
    "conversations": [
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", ["instruction"], ["input"]),
        Turn("assistant", ["output"]),
    ],
    "instruction_context": [
        _SYSTEM,
        Turn("user", ["instruction"], ["context"]),
        Turn("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["response"]),
    ],
    "question_answer": [
        _SYSTEM,
        Turn("user", ["question"]),
        Turn("assistant", ["answer"]),
    ],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add the `fingerprint`, `layout` name and `turns` (role, text) of each `record`.

    A record can be a JSON string, a variant or a struct. Null struct fields are treated as missing, so tables
    with different layouts can be read with a merged schema. Only variants bypass the JSON parser, which
    rejects strings longer than 20 million characters.

    A null text or role becomes an empty string, and a non-string one is serialized as JSON. Records that are
    null, malformed, too large for Spark's JSON parser, or match zero or multiple layouts are kept with a null
    layout and null turns. Rows are converted independently and in full, so duplicates get identical results.
    Other columns are preserved unless overwritten by an output column. Empty input yields empty output.
    """
    required_paths = {
        name: sorted({path for part in parts for path in part.paths})
        for name, parts in layouts.items()
    }
    if (
        not required_paths
        or not all(required_paths.values())
        or len(set(map(tuple, required_paths.values()))) < len(required_paths)
    ):
        raise ValueError("every layout needs its own set of required fields")
    discriminator_paths = sorted(
        {path for paths in required_paths.values() for path in paths}
    )
    depth = max(path.count(".") for path in discriminator_paths) + 1
    layout_map_entries = [
        entry
        for name, paths in required_paths.items()
        for entry in (F.xxhash64(F.lit(paths)), F.lit(name))
    ]

    parsed_col = temp_column_name()
    record = F.col(parsed_col)
    paths = F.array_intersect(
        F.lit(discriminator_paths), _field_paths(record, F.lit(""), depth)
    )
    conversions = [
        F.when(
            F.col("layout") == name, F.concat(*[part.turns(record) for part in parts])
        )
        for name, parts in layouts.items()
    ]
    return (
        records.withColumn(
            parsed_col, with_pushdown_barrier(_as_variant(records, "record"))
        )
        .withColumn("fingerprint", with_pushdown_barrier(F.xxhash64(paths)))
        .withColumn(
            "layout", F.try_element_at(F.create_map(*layout_map_entries), "fingerprint")
        )
        .withColumn("turns", F.coalesce(*conversions))
        .drop(parsed_col)
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate one row per turn (`conv_id`, `turn`, `role`, `text`) into canonical `turns` per `conv_id`.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. A null role or text becomes an
    empty string, duplicate rows are kept as separate turns, and rows with a null ID form one conversation.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    turn = _turn_struct(*(F.coalesce(name, F.lit("")) for name in ("role", "text")))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", turn.alias("said")))
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _as_variant(df: DataFrame, col_name: str) -> Column:
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, VariantType):
        return F.col(col_name)
    return F.try_parse_json(
        F.to_json(col_name, {"ignoreNullFields": "true"})
        if isinstance(data_type, StructType)
        else col_name
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's field paths, traversing up to `depth` levels of objects and arrays of objects."""
    fields = F.coalesce(
        F.try_variant_get(value, "$", "map<string, variant>"), F.create_map()
    )
    if depth == 1:
        return F.transform(F.map_keys(fields), lambda name: F.concat(prefix, name))

    def collect_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        child = entry["value"]
        elements = F.try_variant_get(child, "$", "array<variant>")
        array_paths = F.transform(
            elements,
            lambda element: _field_paths(
                element, F.concat(path, F.lit("[].")), depth - 1
            ),
        )
        object_paths = _field_paths(child, F.concat(path, F.lit(".")), depth - 1)
        return F.concat(
            F.array(path),
            F.coalesce(F.array_distinct(F.flatten(array_paths)), object_paths),
        )

    return F.flatten(F.transform(F.map_entries(fields), collect_paths))


def _elements_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
