"""Edge case tests for the column expressions. All input strings are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit, parse_json

from tests.support import values as plain
from wardbook.functions import dates, documents, numbers, text, values
from wardbook.schema import APPOINTMENTS, BILLING, DOCTORS, PATIENTS


def evaluate_columns(spark, texts, *columns):
    """Evaluate `columns` on each input string, exposed as `text` (raw) and `body` (parsed JSON)."""
    data = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    data = documents.with_parsed_json(data, "text", "body").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in data]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        "null",
        "0",
        '""',
        "[1, {}]",
        '{"a": 1, "a": 2}',
        '"\\u00e9"',
    ]
    trailing_data = [
        '{"a": 1} x',
        "{}{}",
        "{},",
        "{}]",
        '{}, {"seal": 0}',
        "1 2",
        "1,2",
        "truex",
    ]
    malformed = [
        None,
        "",
        " ",
        "{",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '"\t"',
    ]
    is_parsed = evaluate_columns(
        spark, valid + trailing_data + malformed, isnotnull("body")
    )
    assert is_parsed == [True] * len(valid) + [False] * len(trailing_data + malformed)
    edge_cases = [
        "S",
        "[V]",
        "[]]",
        "[[]",
        '{"a" "b"}',
        "{1: 2}",
        "[1,]",
        "-",
        "1.",
        '"\\x"',
        "[-1e5, 0]",
    ]
    is_valid = evaluate_columns(
        spark,
        valid + trailing_data + malformed + edge_cases,
        documents.is_valid_json("text"),
    )
    assert list(map(bool, is_valid)) == is_parsed + [False] * 10 + [True]


def test_json_text_distinguishes_null_from_missing(spark):
    members = [
        "null",
        '"null"',
        '""',
        "72",
        "72.0",
        "72.5",
        "-3",
        "true",
        '"a\\"b"',
        "[1,[]]",
    ]
    texts = [f'{{"a": {{"b": {member}}}}}' for member in (*members, "1" + "0" * 25)]
    texts += ['{"a": {"B": 1}}', '{"a": "b"}', '{"a": [{"b": 1}]}', "[]", "{", None]
    texts += ['{"a": {"b": 1}, "a": {"b": 2, "b": 3}}', '{"\\u0061": {"b": 4}}']
    columns = (documents.json_text("body", "a.b"), documents.json_has("body", "a.b"))
    actual = evaluate_columns(spark, texts, *columns)
    expected = [plain.get_text_at_path(document, "a.b") for document in texts]
    assert actual == [(value, value is not None) for value in expected]


def test_json_digits_accepts_only_one_to_nine_digits(spark):
    cases = {"72": 72, '"072"': 72, "0": 0, "999999999": 999999999}
    cases |= dict.fromkeys(
        ["1000000000", "72.0", "7e1", "-1", '"72\\n"', '" 72"', '""', "null"]
    )
    texts = [f'{{"n": {member}}}' for member in cases]
    assert evaluate_columns(spark, texts, documents.json_digits("body", "n")) == list(
        cases.values()
    )


def test_json_length_and_json_strings_by_value_type(spark):
    members = [
        '["a", "a", null, 1, "b"]',
        "[]",
        '{"x": 1, "y": 2, "x": 3}',
        '"a"',
        "null",
    ]
    texts = [*(f'{{"m": {member}}}' for member in members), "{}"]
    columns = (documents.json_length("body", "m"), documents.json_strings("body", "m"))
    expected = [(5, ["a", "b"]), (0, []), (2, None), (1, None), (1, None), (None, None)]
    assert evaluate_columns(spark, texts, *columns) == expected


def test_json_set_preserves_other_keys_and_their_types(spark):
    patch = parse_json(lit('{"a": null, "c": {"d": 1}}')).cast("map<string,variant>")
    before = '{"a": 1, "b": ["1", 1, false], "c": {"e": 2}}'
    (after,) = evaluate_columns(spark, [before], documents.json_set("text", patch))
    assert json.loads(after) == {"a": None, "b": ["1", 1, False], "c": {"d": 1}}


def test_json_set_preserves_number_formatting(spark):
    numbers_json = f"[72,72.0,-0.5,37.50,1e-07,1E+999,-0,{'9' * 42},0.{'1' * 50}]"
    long_string = json.dumps('say \\"1.0". ' * 20_000)
    before = f'{{"long":{long_string},"n":{numbers_json},"v1.0":"2.0","z":3.0}}'
    patched = documents.json_set(
        "text", documents.parse_members_lossless(lit('{"zz": 1.10}'))
    )
    assert evaluate_columns(spark, [before], patched) == [before[:-1] + ',"zz":1.10}']


def test_json_builders_write_nulls_and_embed_json_verbatim(spark):
    base_object = documents.json_object(
        status=lit(None).cast("string"), findings=lit('"}')
    )
    actual = evaluate_columns(
        spark, ['{"k": 4.0}', None], documents.json_embed(base_object, "r", col("text"))
    )
    prefix = '{"status":null,"findings":"\\"}","r":'
    assert actual == [prefix + '{"k": 4.0}}', prefix + "null}"]


def test_text_normalisation_applies_nfd_strips_marks_and_lowercases(spark):
    characters = (
        chr(code_point)
        for code_point in (*range(0x20, 0x3100), *range(0xAC00, 0xD7A4, 9))
    )
    texts = [f"x{c} " for c in characters if unicodedata.category(c) != "Cn"]
    texts += [unicodedata.normalize("NFD", value) for value in texts]
    texts += ["", "  ", " a", "a\t", "a ", "ΟΔΟΣ", "İ", "🙂 "]
    expected = [plain.normalise_text(value) for value in texts]
    assert evaluate_columns(spark, texts, text.loose("text")) == expected
    assert [text.normalise_literal(value) for value in texts[::50]] == expected[::50]
    text.register_sql_functions(spark)
    assert evaluate_columns(spark, texts, expr("loose(text)")) == expected


@pytest.mark.parametrize(
    ("field", "texts"),
    [
        (
            BILLING["amount_eur"],
            [
                "0",
                "-0.004",
                "-0.005",
                "2.675",
                "999999.994",
                "999999.995",
                "0" * 50 + "1",
                "1e2",
            ]
            + ["0." + "4" * 60, "9" * 60, ".5", "5.", "+5", " 5"],
        ),
        (
            DOCTORS["years_experience"],
            ["-0", "007", "999999999", "1000000000", "1.0", "٣", "1\n"],
        ),
        (
            PATIENTS["date_of_birth"],
            [
                "2024-02-29",
                "2023-02-29",
                "0001-01-01",
                "0000-01-01",
                "9999-12-31",
                "1582-10-10",
            ]
            + ["2024-2-9", "2024-02-09T00:00", "2024"],
        ),
        (
            APPOINTMENTS["appointment_time"],
            [
                "0:00",
                "9:30",
                "09:30",
                "9:30:15",
                "23:59:59",
                "24:00",
                "9:60",
                "9:3",
                "9",
            ],
        ),
        (PATIENTS["gender"], ["male", "FEMALE  ", "Malé", " Male", ""]),
        (PATIENTS["blood_type"], ["", "AB+", "🙂🙂🙂", "AB+ "]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_strings_are_cast_to_declared_field_type(spark, field, texts):
    actual = evaluate_columns(
        spark, [*texts, None], values.stored_value(field, col("text"))
    )
    assert actual == [
        plain.cast_to_field_type(field, value) for value in (*texts, None)
    ]


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = spark.sql(
        "select * from values (1, 32), (1, 3), (7, 7), (0, 0) as t(part, whole)"
    )
    rates = df.select(numbers.percentage(col("part"), col("whole"))).collect()
    assert [rate for (rate,) in rates] == [Decimal("3.13"), Decimal("33.33"), 100, None]


def test_day_and_hour_truncation_uses_utc(spark):
    timestamp = col("text").cast("timestamp")
    texts = [
        "2025-07-01T23:59:59.999999Z",
        "2025-07-02T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    hour = dates.format_hour(dates.utc_hour(timestamp))
    actual = evaluate_columns(spark, texts, dates.utc_day(timestamp), hour)
    assert actual == [
        (dt.date(2025, 7, 1), "2025-07-01 23:00"),
        (dt.date(2025, 7, 2), "2025-07-02 00:00"),
        (dt.date(1969, 12, 31), "1969-12-31 23:00"),
    ]
