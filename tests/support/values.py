"""Pure Python reference implementations of the value parsing, casting and validation rules."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal

from wardbook.schema import Field, FieldKind, Table

ABSENT = object()


def normalise_text(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFD", value)
    return (
        "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        .lower()
        .rstrip(" ")
    )


def parse(text):
    """Parse `text` as JSON, returning `ABSENT` if it is missing or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return ABSENT


def get_value_at_path(document, path):
    value = parse(document)
    for key in path.split("."):
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def as_text(value):
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def get_text_at_path(document, path):
    value = get_value_at_path(document, path)
    return None if value is ABSENT else as_text(value)


def is_json_object(text):
    return isinstance(parse(text), dict)


def extract_heart_rate(document):
    text = get_text_at_path(document, "vitals.heart_rate_bpm")
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


def has_invalid_heart_rate(document):
    return (
        get_text_at_path(document, "vitals.heart_rate_bpm") is not None
        and extract_heart_rate(document) is None
    )


def compute_generated_columns(table_name, document):
    if table_name == "clinical_notes":
        flag = int(get_text_at_path(document, "follow_up_required") == "true")
        return {
            "follow_up_required": flag,
            "heart_rate_bpm": extract_heart_rate(document),
        }
    column = {"lab_results": "lab_status", "treatment_records": "treatment_status"}[
        table_name
    ]
    return {column: get_text_at_path(document, "status")}


def cast_to_field_type(field: Field, text):
    """Cast `text` to the field's type, returning `None` if it is null or invalid for the field."""
    if text is None:
        return None
    text = str(text)
    match field.kind:
        case FieldKind.ID:
            return int(text)
        case FieldKind.TEXT:
            return text if len(text) <= field.width else None
        case FieldKind.JSON:
            return None if parse(text) is ABSENT else text
        case FieldKind.ENUM:
            return next(
                (c for c in field.choices if normalise_text(c) == normalise_text(text)),
                None,
            )
        case FieldKind.INT if re.fullmatch("-?[0-9]{1,9}", text):
            return int(text)
        case FieldKind.MONEY if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            amount = Decimal(text).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
            )
            return amount + 0 if abs(amount) < 1_000_000 else None
        case FieldKind.DATE if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return _try_construct(dt.date, text.split("-"))
        case FieldKind.TIME if re.fullmatch("[0-9]{1,2}(:[0-9]{2}){1,2}", text):
            time = _try_construct(dt.time, text.split(":"))
            return None if time is None else time.isoformat()
    return None


def _try_construct(constructor, parts):
    try:
        return constructor(*map(int, parts))
    except ValueError:
        return None


def is_valid_value(field: Field, text):
    return (
        field.optional if text is None else cast_to_field_type(field, text) is not None
    )


def offered(table: Table, line):
    """Extract the raw column values from a delivery line. An invalid payload is treated as empty."""
    payload = parse(line["payload"])
    payload = payload if isinstance(payload, dict) else {}
    raw_values = {}
    for field in table.supplied:
        if field.kind is FieldKind.ID:
            raw_values[field.name] = line[field.name]
        elif field.kind is FieldKind.JSON:
            raw_values[field.name] = line["document"]
        elif field.name == table.key:
            raw_values[field.name] = line["text_key"]
        else:
            value = payload.get(field.name, field.default)
            raw_values[field.name] = None if value is None else as_text(value)
    return raw_values
