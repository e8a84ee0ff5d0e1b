"""Normalise chat records in various layouts to canonical turns using native Spark expressions.

Each record is a JSON string. Its nested field paths are hashed into a fingerprint that selects a
layout, which declares the paths to the roles and texts. Paths that no layout references are
excluded from the fingerprint, so ids, scores and other metadata do not affect layout detection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    map_entries,
    md5,
    nullif,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from wardbook.llm.expressions import let, nested_literal, lookup
from wardbook.session import configure_session

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed `role`, built by joining the fields at `paths` with blank lines.

    The first path is required unless the turn is `optional`. Empty optional turns are dropped.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def fields(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {
            path: not (index or self.optional) for index, path in enumerate(self.paths)
        }

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        text = concat_ws(
            "\n\n", *(nullif(_extract_text(record, p), lit("")) for p in self.paths)
        )
        turns = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageArray:
    """One turn per element of the array at `path`; without a path, the record is a single message.

    `role` and `text` are paths relative to an element, and `roles` maps role aliases to canonical
    names. A `text` path such as `content[].text` concatenates the parts of a nested array.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def fields(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        prefix = f"{self.path}[]." if self.path else ""
        return {prefix + self.role: True, prefix + self.text: True}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        role_map = nested_literal(dict(self.roles), "map<string,string>")

        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            return _make_turn(
                coalesce(try_element_at(role_map, role), role),
                _extract_text(message, self.text),
            )

        return transform(
            _extract_array(record, self.path) if self.path else array(record), to_turn
        )


Layout = Sequence[FixedRoleTurn | MessageArray]

_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM_TURN, MessageArray("messages", "role", "content")),
    "message_parts": (_SYSTEM_TURN, MessageArray("messages", "role", "content[].text")),
    "contents": (MessageArray("contents", "role", "parts[].text", _ROLE_ALIASES),),
    "speakers": (
        _SYSTEM_TURN,
        MessageArray("conversations", "from", "value", _ROLE_ALIASES),
    ),
    "instruction": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("instruction", "input")),
        FixedRoleTurn("assistant", ("output",)),
    ),
    "instruction_context": (
        FixedRoleTurn("user", ("instruction", "context")),
        FixedRoleTurn("assistant", ("response",)),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("prompt",)),
        FixedRoleTurn("assistant", ("completion",)),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("prompt",)),
        FixedRoleTurn("assistant", ("response",)),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("question",)),
        FixedRoleTurn("assistant", ("answer",)),
    ),
    "single_turn": (MessageArray(None, "role", "text"),),
}


def with_canonical_turns(
    records_df: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Add the columns `fingerprint`, `layout` and `turns`, an array of `(role, text)`.

    Records that are null, are invalid JSON or match no layout are kept, with a null layout and no
    turns. A null field counts as present and is read as an empty string. Rows are processed
    independently with no shuffle, and existing columns with these three names are replaced.
    """
    configure_session(records_df.sparkSession)
    known_paths = sorted(
        {path for layout in layouts.values() for path in _get_layout_fields(layout)}
    )
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    registry = _build_layout_registry(layouts)

    def normalise_record(record: Column) -> Column:
        paths = array_intersect(
            nested_literal(known_paths, "array<string>"),
            extract_field_paths(record, max_depth),
        )

        def apply_layout(fingerprint: Column) -> Column:
            layout = lookup(registry, "string", fingerprint)
            turns = let(
                layout, lambda name: _extract_turns_by_layout(record, name, layouts)
            )
            return struct(
                fingerprint.alias("fingerprint"),
                layout.alias("layout"),
                turns.alias("turns"),
            )

        return let(md5(array_join(paths, ",")), apply_layout)

    base_df = records_df.drop("fingerprint", "layout", "turns")
    return base_df.select(
        "*", inline(transform(array(try_parse_json(record_col)), normalise_record))
    )


def extract_field_paths(
    value: Column, max_depth: int, prefix: Column | None = None
) -> Column:
    """Return a variant's distinct leaf paths, e.g. `messages[].role`, truncated at `max_depth`."""
    current_path = lit("") if prefix is None else prefix
    if max_depth == 0:
        return array(current_path)
    key_prefix = current_path if prefix is None else concat(current_path, lit("."))

    def make_node(path: Column, child: Column) -> Column:
        return struct(path.alias("path"), child.alias("value"))

    def extract_child_paths(children: Column) -> Column:
        paths = transform(
            children,
            lambda c: extract_field_paths(c["value"], max_depth - 1, c["path"]),
        )
        return coalesce(array_distinct(flatten(paths)), array(current_path))

    members = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    items = try_variant_get(value, "$", "array<variant>")
    return extract_child_paths(
        coalesce(
            transform(
                members, lambda m: make_node(concat(key_prefix, m["key"]), m["value"])
            ),
            transform(
                items, lambda item: make_node(concat(current_path, lit("[]")), item)
            ),
        )
    )


def _get_layout_fields(layout: Layout) -> dict[str, bool]:
    return {
        path: required for part in layout for path, required in part.fields().items()
    }


def _generate_fingerprints(layout: Layout) -> Iterator[str]:
    """Yield a fingerprint for each combination of the layout's optional fields."""
    fields = _get_layout_fields(layout)
    optional = [path for path, required in fields.items() if not required]
    for count in range(len(optional) + 1):
        for omitted in combinations(optional, count):
            yield hashlib.md5(
                ",".join(sorted(fields.keys() - omitted)).encode()
            ).hexdigest()


def _build_layout_registry(layouts: Mapping[str, Layout]) -> dict[str, str]:
    registry: dict[str, str] = {}
    for name, layout in layouts.items():
        for fingerprint in _generate_fingerprints(layout):
            if registry.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"the layouts {registry[fingerprint]} and {name} look alike"
                )
    return registry


def _extract_turns_by_layout(
    record: Column, matched_layout: Column, layouts: Mapping[str, Layout]
) -> Column:
    def add_branch(fallback: Column, name: str) -> Column:
        turns = concat(*(part.turns(record) for part in layouts[name]))
        return when(matched_layout == name, turns).otherwise(fallback)

    return reduce(add_branch, layouts, array().cast(_TURNS_SCHEMA))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    array_path, is_array, element_path = path.partition("[].")
    if is_array:
        return concat_ws(
            "",
            transform(
                _extract_array(value, array_path),
                lambda v: _extract_text(v, element_path),
            ),
        )
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))
