"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from offerscope.llm import spans
from offerscope.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from offerscope.llm.columns import bind, prefix_scan, expand_struct

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``.

    Control strings in roles and texts are replaced by ``escape`` and a digit, so content cannot
    inject a turn. The default escape character does not occur in ordinary text, so backslashes
    and markup are left unchanged.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self._markers()
        if len(self.escape) != 1 or self.escape in "0123\n":
            raise ValueError(
                "The escape must be one character other than 0 to 3 or a line break."
            )
        if any(
            re.search(f"[0-3\n{re.escape(self.escape)}]", marker) for marker in markers
        ):
            raise ValueError(
                "A marker must be one line, without the escape or the digits 0 to 3."
            )
        is_nested = markers[0] in markers[1] or markers[1] in markers[0]
        if is_nested or any(
            marker[0] in other[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "Markers must differ, and begin with a character found nowhere else."
            )

    def render(self, turns: Column) -> Column:
        """Return a struct of ``formatted`` text and ``loss_spans`` (0-based code point offsets)."""

        def render_turn(turn: Column) -> Column:
            text = self._escaped(turn["text"])
            role = self._escaped(turn["role"], "\n")
            rendered = concat(
                lit(self.opening), role, lit("\n"), text, lit(self.closing)
            )
            loss_length = when(turn["role"].isin(*self.trained_roles), length(text))
            return struct(rendered.alias("whole"), loss_length.alias("trained"))

        def build_span(segment: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.closing)
            return struct((end - segment["trained"]).alias("start"), end.alias("end"))

        def concat_segments(segments: Column) -> Column:
            ends = prefix_scan(
                transform(segments, lambda segment: length(segment["whole"])), add
            )
            loss_spans = F.filter(
                zip_with(segments, ends, build_span), lambda s: s["start"].isNotNull()
            )
            formatted = array_join(segments["whole"], "")
            return struct(formatted.alias("formatted"), loss_spans.alias("loss_spans"))

        return bind(transform(turns, render_turn), concat_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            fields = split(substr(segment, lit(len(self.opening) + 1)), "\n", 2)
            role = self._unescaped(fields[0], "\n")
            text = self._unescaped(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        segments = split(formatted, re.escape(self.closing))
        return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text of all loss spans, unescaped and concatenated without a separator."""
        return self._unescaped(
            array_join(spans.extract_span_texts(formatted, loss_spans), "")
        )

    def _markers(self) -> tuple[str, str]:
        """Return the opening and closing markers without trailing newlines.

        Otherwise, the newline that follows a role could complete an unescaped marker.
        """
        return self.opening.rstrip("\n"), self.closing.rstrip("\n")

    def _codes(self, *extra_controls: str) -> list[tuple[str, str]]:
        controls = (self.escape, *self._markers(), *extra_controls)
        return [
            (control, f"{self.escape}{digit}") for digit, control in enumerate(controls)
        ]

    def _escaped(self, text: Column, *extra_controls: str) -> Column:
        for control, code in self._codes(*extra_controls):
            text = replace(text, lit(control), lit(code))
        return text

    def _unescaped(self, text: Column, *extra_controls: str) -> Column:
        for control, code in reversed(self._codes(*extra_controls)):
            text = replace(text, lit(code), lit(control))
        return text


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn`` and ``record`` (in any layout) as training text.

    A record may hold one turn or a whole conversation; ``turn`` orders a conversation's records.
    The result has ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``unmapped``, the count
    of records with an unknown layout. Each part covers ``turns_per_part`` values of ``turn``, which
    distributes very long conversations across tasks. Concatenating the parts in order gives the
    full conversation.

    Ties on ``turn`` are broken by role and text, and duplicate rows produce duplicate turns.
    Records with a null ``turn`` come last, in a null part. Rows with a null ``conv_id`` form one
    conversation. Null roles and texts are treated as empty, text is never truncated, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    normalized_df = normalize_turns(
        records_df.select("conv_id", "turn", "record"), layouts
    )
    sorted_records = sort_array(collect_list(struct("turn", "turns")))
    parts_df = normalized_df.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part")
    ).agg(
        flatten(sorted_records["turns"]).alias("turns"),
        count_if(col("layout").isNull()).alias("unmapped"),
    )
    return expand_struct(parts_df, template.render(col("turns"))).drop("turns")


def audit_chats(
    parts_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted parts and compute checksums of each conversation's turns and loss text.

    Partial SHA-256 digests cannot be merged, so unlike formatting, the audit has to collect each
    conversation into a single row.
    """
    formatted = col("formatted")

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    part_struct = struct(
        col("part").isNull(),
        "part",
        array_join(transform("turns", serialize_turn), "").alias("listing"),
        template.loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    conversations_df = (
        parts_df.withColumn("turns", template.parse(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(part_struct)).alias("pieces"),
            F.sum(length(formatted)).alias("formatted_chars"),
            F.sum("unmapped").alias("unmapped"),
        )
    )
    loss_text = array_join("pieces.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pieces.listing", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "unmapped",
    )
