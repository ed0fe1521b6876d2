"""Normalize prompt, instruction and message records with different layouts into canonical turns.

Each record is fingerprinted by a hash of its nested field paths, and the fingerprint selects one of
the declared layouts. Supporting a new dataset only requires a new entry in ``LAYOUTS``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    map_entries,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from offerscope.llm.columns import bind, nested_literal, expand_struct

TURNS_SCHEMA = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps the ``text`` field, followed by the ``context`` field, to one turn with a fixed role.

    An ``optional`` turn is omitted when its ``text`` field is missing from the record.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.text: not self.optional} | (
            {self.context: False} if self.context else {}
        )

    def turns(self, record: Column) -> Column:
        fields = (_get_field(record, path, "string") for path in self.paths())
        text = concat_ws("\n\n", *(when(value != "", value) for value in fields))
        turn = struct(lit(self.role).alias("role"), text.alias("text"))
        has_text = _get_field(record, self.text).isNotNull()
        return when(has_text, array(turn)).otherwise(nested_literal([], TURNS_SCHEMA))


@dataclass(frozen=True)
class MessagesMapping:
    """Maps the messages in the array field ``within`` to turns.

    If ``within`` is not set, the record itself is a single message. A message's ``text`` is either
    a string or an array of content blocks that store their text in the ``block`` field.
    ``roles`` maps the dataset's role names to canonical ones; unmapped roles are unchanged.
    """

    role: str
    text: str
    within: str | None = None
    block: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        prefix = f"{self.within}." if self.within else ""
        block_paths = {f"{prefix}{self.text}.{self.block}": False} if self.block else {}
        return {prefix + self.role: True, prefix + self.text: True} | block_paths

    def turns(self, record: Column) -> Column:
        messages = _as_variant_array(
            _get_field(record, self.within) if self.within else record
        )
        return transform(messages, lambda message: self._turn(message))

    def _turn(self, message: Column) -> Column:
        raw_role = coalesce(_get_field(message, self.role, "string"), lit(""))
        mapped_role = try_element_at(
            nested_literal(dict(self.roles), "map<string, string>"), raw_role
        )
        texts = [_get_field(message, self.text, "string"), lit("")]
        if self.block:
            blocks = _get_field(message, self.text, "array<variant>")
            block_texts = transform(
                blocks, lambda block: _get_field(block, self.block, "string")
            )
            texts.insert(0, array_join(block_texts, "\n"))
        return struct(
            coalesce(mapped_role, raw_role).alias("role"),
            coalesce(*texts).alias("text"),
        )


@dataclass(frozen=True)
class ChatLayout:
    """A record layout: ordered turn mappings, plus paths from other layouts to allow and ignore."""

    name: str
    parts: Sequence[TurnMapping | MessagesMapping]
    ignored: Sequence[str] = ()

    def path_sets(self) -> Iterator[list[str]]:
        """Yield each combination of field paths that this layout accepts, as a sorted list."""
        paths = dict.fromkeys(self.ignored, False)
        for mapping in self.parts:
            paths |= mapping.paths()
        optional_paths = [path for path, required in paths.items() if not required]
        for count in range(len(optional_paths) + 1):
            for omitted_paths in combinations(optional_paths, count):
                yield sorted(paths.keys() - omitted_paths)


_SYSTEM_TURN = TurnMapping("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _build_prompt_response_layout(
    name: str, prompt_turn: TurnMapping, response_field: str
) -> ChatLayout:
    return ChatLayout(
        name,
        [
            _SYSTEM_TURN,
            prompt_turn,
            TurnMapping("assistant", response_field, optional=True),
        ],
    )


# Common layouts in public datasets. If two accept the same paths, the first takes precedence.
LAYOUTS = (
    ChatLayout("turn", [MessagesMapping("role", "text")]),
    ChatLayout("message", [MessagesMapping("role", "content", block="text")]),
    ChatLayout(
        "messages",
        [_SYSTEM_TURN, MessagesMapping("role", "content", "messages", "text")],
        ["prompt"],
    ),
    ChatLayout(
        "speakers",
        [
            _SYSTEM_TURN,
            MessagesMapping("from", "value", "conversations", roles=_ROLE_ALIASES),
        ],
    ),
    ChatLayout(
        "contents",
        [MessagesMapping("role", "parts", "contents", "text", _ROLE_ALIASES)],
    ),
    _build_prompt_response_layout(
        "instruction_output", TurnMapping("user", "instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response",
        TurnMapping("user", "instruction", "context"),
        "response",
    ),
    _build_prompt_response_layout(
        "prompt_completion", TurnMapping("user", "prompt"), "completion"
    ),
    _build_prompt_response_layout(
        "prompt_response", TurnMapping("user", "prompt"), "response"
    ),
    _build_prompt_response_layout(
        "question_answer", TurnMapping("user", "question", "context"), "answer"
    ),
    _build_prompt_response_layout(
        "inputs_targets", TurnMapping("user", "inputs"), "targets"
    ),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``paths``, ``fingerprint``, ``layout`` and ``turns`` columns derived from ``record``.

    A record is a JSON string, a struct or a variant. Its fingerprint only covers paths declared by
    some layout, so metadata fields do not affect it. Null roles and texts are treated as empty.
    Null, malformed and unrecognized records are kept, with a null ``layout`` and no turns.
    Rows are processed independently. Other columns pass through, unless they share a name with
    one of the new columns.
    """
    layout_paths = [
        (paths, layout.name) for layout in layouts for paths in layout.path_sets()
    ]
    known_paths = sorted({path for paths, _ in layout_paths for path in paths})
    max_depth = 1 + max(path.count(".") for path in known_paths)
    fingerprints = array(
        *(xxhash64(nested_literal(paths, "array<string>")) for paths, _ in layout_paths)
    )
    layout_names = nested_literal([name for _, name in layout_paths], "array<string>")

    def normalize_record(record: Column, paths: Column) -> Column:
        matched_paths = sort_array(
            array_intersect(paths, nested_literal(known_paths, "array<string>"))
        )
        fingerprint = xxhash64(matched_paths)
        return bind(
            get(
                layout_names, array_position(fingerprints, fingerprint).cast("int") - 1
            ),
            lambda layout_name: struct(
                paths.alias("paths"),
                fingerprint.alias("fingerprint"),
                layout_name.alias("layout"),
                _extract_turns(record, layout_name, layouts).alias("turns"),
            ),
        )

    normalized = bind(
        _as_variant(records_df),
        lambda record: bind(
            sort_array(_extract_field_paths(record, max_depth)),
            lambda p: normalize_record(record, p),
        ),
    )
    return expand_struct(records_df, normalized)


def count_by_layout(normalized_df: DataFrame) -> DataFrame:
    """Count records by field paths and layout. Those with a null ``layout`` need a mapping."""
    return normalized_df.groupBy("paths", "fingerprint", "layout").agg(
        F.count("*").alias("records")
    )


def _extract_turns(
    record: Column, layout_name: Column, layouts: Sequence[ChatLayout]
) -> Column:
    branches = (
        when(
            layout_name == layout.name,
            concat(*(mapping.turns(record) for mapping in layout.parts)),
        )
        for layout in layouts
    )
    return coalesce(*branches, nested_literal([], TURNS_SCHEMA))


def _as_variant(records_df: DataFrame) -> Column:
    record_type = records_df.schema["record"].dataType
    if isinstance(record_type, VariantType):
        return col("record")
    if isinstance(record_type, StructType):
        return to_variant_object("record")
    return try_parse_json("record")


def _extract_field_paths(value: Column, depth: int) -> Column:
    """Return an object's distinct dotted field paths. Array elements share their array's path."""
    fields = coalesce(
        map_entries(try_variant_get(value, "$", "map<string, variant>")), array()
    )

    def get_entry_paths(entry: Column) -> Column:
        if depth == 1:
            return array(entry["key"])
        child_paths = flatten(
            transform(
                _as_variant_array(entry["value"]),
                lambda item: _extract_field_paths(item, depth - 1),
            )
        )
        prefixed_paths = transform(
            child_paths, lambda path: concat_ws(".", entry["key"], path)
        )
        return concat(array(entry["key"]), prefixed_paths)

    return array_distinct(flatten(transform(fields, get_entry_paths)))


def _as_variant_array(value: Column) -> Column:
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))


def _get_field(value: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{name}", data_type)
