"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tests.llm.support import assert_no_python_udfs, table, with_conflicting_columns
from wardbook.llm.chat_layouts import (
    LAYOUTS,
    MessageArray,
    FixedRoleTurn,
    with_canonical_turns,
    extract_field_paths,
)
from wardbook.llm.chat_template import ChatTemplate, format_chats

RECORDS_SCHEMA = "conv_id long, position long, record string"
ASKED = ("user", "Why?")
ANSWERED = ("assistant", "Because.")
EXAMPLES = {
    "messages": (
        {
            "id": 7,
            "messages": [
                {"role": r, "content": t, "n": 1} for r, t in (ASKED, ANSWERED)
            ],
        },
        [ASKED, ANSWERED],
    ),
    "message_parts": (
        {
            "system": "Be brief.",
            "messages": [{"role": "user", "content": [{"text": "Why"}, {"text": "?"}]}],
        },
        [("system", "Be brief."), ASKED],
    ),
    "contents": (
        {"contents": [{"role": "model", "parts": [{"text": "Because."}]}]},
        [ANSWERED],
    ),
    "speakers": (
        {
            "conversations": [
                {"value": "Why?", "from": "human"},
                {"from": "tool", "value": None},
            ]
        },
        [ASKED, ("tool", "")],
    ),
    "instruction": (
        {
            "output": "3",
            "input": "1 + 2",
            "instruction": "Add.",
            "meta": {"tags": ["sum"]},
        },
        [("user", "Add.\n\n1 + 2"), ("assistant", "3")],
    ),
    "instruction_context": (
        {"instruction": "Why?", "context": "", "response": "Because."},
        [ASKED, ANSWERED],
    ),
    "prompt_completion": (
        {"prompt": "Why?", "completion": "Because."},
        [ASKED, ANSWERED],
    ),
    "prompt_response": (
        {"system": None, "prompt": "Why?", "response": "Because."},
        [ASKED, ANSWERED],
    ),
    "question_answer": (
        {"question": "Why?", "answer": 42},
        [ASKED, ("assistant", "42")],
    ),
    "single_turn": ({"role": "user", "text": "Why?"}, [ASKED]),
}


def make_turn_json(role, text):
    return json.dumps({"role": role, "text": text})


def parse_formatted_chats(chats_df, template=ChatTemplate()):
    formatted_col = col("formatted")
    return chats_df.withColumns(
        {
            "turns": template.parse(formatted_col),
            "trained": template.trained_text(formatted_col, col("loss_spans")),
        }
    ).collect()


def test_detects_each_layout_and_extracts_turns(spark):
    rows = [(name, json.dumps(record)) for name, (record, _) in EXAMPLES.items()]
    result = with_canonical_turns(
        table(spark, rows, "name string, record string")
    ).collect()
    assert {row.name: (row.layout, row.turns) for row in result} == {
        name: (name, EXAMPLES[name][1]) for name in LAYOUTS
    }


def test_preserves_rows_with_no_matching_layout(spark):
    unmatched = [
        None,
        "",
        "{",
        "[]",
        "7",
        "{}",
        '{"prompt": "alone"}',
        '{"messages": []}',
    ]
    records = with_conflicting_columns(
        table(spark, zip(unmatched), "record string"), "turns", "layout"
    )
    assert (
        with_canonical_turns(records).select("layout", "turns").collect()
        == [(None, [])] * 8
    )


def test_extracts_field_paths_from_nested_objects_and_arrays(spark):
    record = parse_json(
        lit('{"a": {"b": [{"c": 1}, {"c": 2, "d": {"e": 3}}]}, "f": null}')
    )
    (paths,) = spark.range(1).select(extract_field_paths(record, 4)).first()
    assert sorted(paths) == ["a.b[].c", "a.b[].d", "f"]


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    layouts = {
        "ticket": (
            FixedRoleTurn("user", ("case.title",)),
            MessageArray("case.log", "by.kind", "body"),
        )
    }
    record = {
        "case": {
            "title": "Why?",
            "log": [{"by": {"kind": "assistant"}, "body": "Because."}],
        }
    }
    records = table(spark, [(json.dumps(record),)], "record string")
    assert with_canonical_turns(records, layouts=layouts).first().turns == [
        ASKED,
        ANSWERED,
    ]
    with pytest.raises(ValueError, match="look alike"):
        with_canonical_turns(records, layouts={**layouts, "twin": layouts["ticket"]})


def test_adversarial_and_long_texts_round_trip(spark):
    rng, template = random.Random(21), ChatTemplate()
    parts = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
        template.escape,
    ]
    parts += ["0;", "1;", "<|im_", "end|>", "<", "\n", "😀", "é", "ok", "\\", "$1"]

    def sample_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    def sample_role():
        return rng.choice(["user", "assistant", sample_text()])

    chats = [
        [(sample_role(), sample_text()) for _ in range(rng.randint(1, 6))]
        for _ in range(300)
    ]
    chats += [
        [("assistant", "é😀 " * 100_000)],
        [("assistant", sample_text()) for _ in range(3000)],
    ]
    rows = [
        (conv_id, pos, make_turn_json(*turn))
        for conv_id, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    formatted_df = format_chats(table(spark, rows, RECORDS_SCHEMA))
    assert_no_python_udfs(formatted_df)
    result = parse_formatted_chats(formatted_df)
    assert {row.conv_id: row.turns for row in result} == dict(enumerate(chats))
    for row in result:
        assert row.trained == "".join(
            t for role, t in chats[row.conv_id] if role == "assistant"
        )
        assert row.formatted.count(template.end) == len(row.turns)
        assert not any(token in row.formatted for token in template.reserved)


def test_handles_nulls_ties_duplicates_split_chats_and_empty_input(spark):
    rows = [
        (None, None, make_turn_json("user", "last")),
        (None, 1, make_turn_json("user", "b")),
        (None, 1, make_turn_json("user", "a")),
        (None, 1, make_turn_json("user", "a")),
        (None, 0, make_turn_json(None, None)),
        (None, 2, None),
        (None, 10, make_turn_json(*ANSWERED)),
    ]
    records = with_conflicting_columns(
        table(spark, rows, RECORDS_SCHEMA), "part", "formatted", "turns"
    )
    first, second = parse_formatted_chats(
        format_chats(records, part_positions=10).orderBy("part")
    )
    assert first.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (first.n_unmapped, first.loss_spans, first.trained) == (1, [], "")
    assert second.formatted == "<|im_start|>assistant<|im_sep|>Because.<|im_end|>"
    assert second.loss_spans == [(31, 39)]
    assert format_chats(records.limit(0)).collect() == []


def test_rejects_ambiguous_template_delimiters():
    with pytest.raises(ValueError, match="escaped"):
        ChatTemplate(start="###")
