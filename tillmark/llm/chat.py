"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into a block, and the blocks are wrapped in role markers and concatenated. Merged turns are separated
by a marker and control strings in the text are escaped, so the turns can be parsed back losslessly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillmark.llm.expressions import nested_literal, extract_spans, let, exclusive_scan
from tillmark.llm.frames import with_exclusive_prefix_sums
from tillmark.operators.joins import lookup_join
from tillmark.workspace import materialize

_BYTES_PER_TURN = 256
_MARKER_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_BLOCKS_TYPE = "array<struct<role:string,texts:array<string>>>"


def _instruction_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: distinct names in angle or square brackets.

    `roles` gives the markers before and after a role's block. Any other role is written as its name
    between the first two of `other_role`, and the third closes its block.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_instruction_markers)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    next_turn: str = "[MORE]"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.markers
        if len(set(markers)) < len(markers) or not all(
            map(_MARKER_PATTERN.fullmatch, markers)
        ):
            raise ValueError(
                "control strings must be distinct names in angle or square brackets"
            )

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        role_markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.begin, *role_markers, *self.other_role, self.next_turn]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each control string's opening bracket, even if already escaped."""
        return regexp_replace(text, rf"([<\[]){self._before_name}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, rf"([<\[])\\{self._before_name}", "$1")

    @property
    def _before_name(self) -> str:
        return rf"(?=\\*+(?:{_build_alternation_pattern([marker[1:] for marker in self.markers])}))"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Format each conversation in `turns_df` (conv_id, turn, role, text) with a single shuffle.

    Returns `conv_id`, `segment`, `formatted` and `loss_spans`: the `start` and `end` code point
    offsets of each text from the trained role. Each conversation produces one row with a null
    segment, unless it exceeds `segment_bytes`. In that case it is split at turn boundaries into
    numbered, independently formatted segments of about that size, so no task has to hold all of it.

    A null text or role is treated as empty. Turns are ordered by `turn` (nulls last), with ties
    broken by role and text. Duplicate rows are kept as repeated turns, and rows with a null id form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    segmented_df = _with_segments(
        turns_df.select("conv_id", turn.alias("turn")), segment_bytes
    )
    sorted_turns = sort_array(collect_list("turn"))
    grouped_df = segmented_df.groupBy("conv_id", "segment").agg(
        sorted_turns.alias("turns")
    )
    pieces = transform(
        _group_turns_into_blocks(col("turns")),
        lambda block: _render_block(block, template),
    )
    rendered_df = grouped_df.select(
        "conv_id", "segment", flatten(pieces).alias("pieces")
    )
    return rendered_df.select(
        "conv_id",
        "segment",
        concat_ws("", lit(template.begin), "pieces.text").alias("formatted"),
        _compute_loss_spans(col("pieces"), len(template.begin)).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into an array of (`role`, `text`) structs."""
    role_by_marker = {opening: role for role, (opening, _) in template.roles.items()}
    name_opening, name_closing, other_closing = template.other_role
    closing_markers = [
        other_closing,
        *(closing for _, closing in template.roles.values()),
    ]
    role_name_pattern = f"{re.escape(name_opening)}(.*?){re.escape(name_closing)}"
    header_pattern = f"(?s)^(?:({_build_alternation_pattern(list(role_by_marker))})|{role_name_pattern})"

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    def parse_block(block: Column) -> Column:
        marker, role_name = (
            regexp_extract(block, header_pattern, group) for group in (1, 2)
        )
        known_role = try_element_at(
            nested_literal(role_by_marker, "map<string,string>"), marker
        )
        texts = split(
            regexp_replace(block, header_pattern, ""), re.escape(template.next_turn)
        )
        return let(
            coalesce(known_role, template.unescape(role_name)),
            lambda role: transform(texts, lambda text: build_turn(role, text)),
        )

    blocks = split(
        substr(formatted, lit(len(template.begin) + 1)),
        _build_alternation_pattern(closing_markers),
    )
    return flatten(transform(array_remove(blocks, ""), parse_block))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without a separator."""
    texts = transform(
        extract_spans(formatted, loss_spans), lambda text: template.unescape(text)
    )
    return array_join(texts, "")


def _build_alternation_pattern(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings)) or "(?!)"


def _with_segments(turns_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each turn a `segment`. Only oversized conversations need to be sorted for this."""
    turn_size = octet_length("turn.role") + octet_length("turn.text") + _BYTES_PER_TURN
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_df = materialize(sizes_df.where(col("size") > segment_bytes))
    null_segment = lit(None).cast("long").alias("segment")
    if oversized_df.isEmpty():
        return turns_df.select("*", null_segment)
    starts_df = materialize(
        with_exclusive_prefix_sums(oversized_df, ["conv_id"], start=col("size"))
    )
    joined_df = lookup_join(turns_df, starts_df.drop("size"), ["conv_id"])
    offsets_df = with_exclusive_prefix_sums(
        joined_df.where("start IS NOT NULL"), ["conv_id", "turn"], before=turn_size
    )
    segmented_df = offsets_df.selectExpr(
        "conv_id", "turn", f"(before - start) DIV {segment_bytes} AS segment"
    )
    return (
        joined_df.where("start IS NULL")
        .select("conv_id", "turn", null_segment)
        .union(segmented_df)
    )


def _group_turns_into_blocks(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (`role`, `texts`) blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block["role"].eqNullSafe(turn["role"])
        texts = when(is_same_role, array_append(last_block["texts"], turn["text"]))
        texts = texts.otherwise(array(turn["text"]))
        completed_blocks = F.slice(blocks, 1, size(blocks) - is_same_role.cast("int"))
        return array_append(
            completed_blocks, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), append_turn)


def _render_block(block: Column, template: ChatTemplate) -> Column:
    """Render a block as an array of markers and escaped texts, each with a `loss` mask flag."""

    def build_piece(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    role = block["role"]
    name_opening, name_closing, other_closing = map(lit, template.other_role)
    markers = try_element_at(
        nested_literal(dict(template.roles), "map<string,array<string>>"), role
    )
    opening = coalesce(
        markers[0], concat(name_opening, template.escape(role), name_closing)
    )
    prefixed_texts = transform(
        block["texts"],
        lambda text, index: array(
            build_piece(when(index == 0, opening).otherwise(template.next_turn)),
            build_piece(template.escape(text), role == template.trained_role),
        ),
    )
    return array_append(
        flatten(prefixed_texts), build_piece(coalesce(markers[1], other_closing))
    )


def _compute_loss_spans(pieces: Column, base_offset: int) -> Column:
    def build_span(piece: Column, offset: Column) -> Column:
        start = offset + base_offset
        end = start + length(piece["text"])
        return when(piece["loss"], struct(start.alias("start"), end.alias("end")))

    lengths = transform(pieces, lambda piece: length(piece["text"]))
    return array_compact(
        zip_with(pieces, exclusive_scan(lengths, lambda acc, x: acc + x), build_span)
    )
