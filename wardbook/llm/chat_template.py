"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from wardbook.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns
from wardbook.llm.expressions import extract_spans, let, exclusive_prefix_sums

POSITIONS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, the role, `separator`, the text and `end`.

    Within roles and texts, these three delimiters, the `reserved` control tokens of other templates
    and `escape` itself are each encoded as `escape`, a number and a semicolon. This prevents
    message content from injecting a turn, and is fully reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = [token for token, _ in self._escapes()[1:]]
        for a, b in product(tokens, tokens):
            overlaps = any(b.startswith(a[i:]) for i in range(1, len(a))) or (
                a != b and a in b
            )
            if overlaps or self.escape in a or a[0] in "0123456789;":
                raise ValueError(
                    f"the control string {a!r} cannot be escaped without doubt"
                )

    def escaped(self, text: Column) -> Column:
        """Replace each control token in `text` with its escape sequence."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._escapes(), text
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the control tokens in `text`; the inverse of `escaped`."""
        pairs = [(escape_seq, token) for token, escape_seq in reversed(self._escapes())]
        return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), pairs, text)

    def render(self, turns: Column) -> Column:
        """Render an array of `(role, text)` turns as a `(formatted, loss_spans)` struct."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.start), self.escaped(turn["role"]), lit(self.separator)
            )
            return struct(
                concat(header, self.escaped(turn["text"]), lit(self.end)).alias("text"),
                length(header).alias("head"),
                turn["role"].isin(list(self.trained_roles)).alias("trained"),
            )

        def get_loss_span(segment: Column, start: Column) -> Column:
            end = start + length(segment["text"]) - len(self.end)
            return when(
                segment["trained"],
                struct((start + segment["head"]).alias("start"), end.alias("end")),
            )

        def concat_segments(segments: Column) -> Column:
            offsets = exclusive_prefix_sums(
                transform(segments, lambda segment: length(segment["text"]))
            )
            return struct(
                array_join(segments["text"], "").alias("formatted"),
                array_compact(zip_with(segments, offsets, get_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return let(transform(turns, render_turn), concat_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of `(role, text)` turns."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.separator, 1)
            text = substring_index(
                substring_index(segment, self.separator, -1), self.end, 1
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        segments = F.filter(
            split(formatted, rf"\Q{self.start}\E"), lambda segment: segment != ""
        )
        return transform(segments, parse_turn)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by `loss_spans`."""
        return self.unescaped(array_join(extract_spans(formatted, loss_spans), ""))

    def _escapes(self) -> list[tuple[str, str]]:
        tokens = (self.escape, self.start, self.separator, self.end, *self.reserved)
        return [(token, f"{self.escape}{index};") for index, token in enumerate(tokens)]


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
    part_positions: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Format `(conv_id, position, record)` rows, where `record` is JSON with one or more turns.

    Returns `conv_id`, `part`, `formatted`, `loss_spans` (zero-based `(start, end)` code point
    offsets of the text to train on) and `n_unmapped` (the number of records matching no layout).
    Conversations are split into a new part every `part_positions` positions, so that very long ones
    are spread over multiple rows.

    Records are ordered by position, with nulls last in part 0 and ties broken by their turns.
    Records are not deduplicated. Null roles and texts become empty strings, rows with a null
    `conv_id` form one conversation, other columns are ignored, and empty input returns no rows.
    """
    turns_df = with_canonical_turns(
        records_df.select("conv_id", "position", "record"), "record", layouts
    )
    part = coalesce(expr(f"position div {part_positions}"), lit(0)).alias("part")
    sorted_records = sort_array(
        collect_list(struct(isnull("position"), "position", "turns"))
    )
    parts_df = turns_df.groupBy("conv_id", part).agg(
        flatten(sorted_records["turns"]).alias("turns"),
        count_if(isnull("layout")).alias("n_unmapped"),
    )
    rendered = inline(array(template.render(col("turns"))))
    return parts_df.select("conv_id", "part", rendered, "n_unmapped")
