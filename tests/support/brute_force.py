"""Brute-force reference implementations of the reports and audits that have no SQL reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from tests.support.clinic import BUSINESS_TABLE_NAMES, COLLECTIONS
from tests.support.values import (
    ABSENT,
    cast_to_field_type,
    has_invalid_heart_rate,
    is_json_object,
    normalise_text,
    offered,
    parse,
    get_text_at_path,
    get_value_at_path,
)
from wardbook.schema import TABLES, FieldKind


def _get_validation_error(field, text):
    value = cast_to_field_type(field, text)
    if text is None:
        return None if field.optional else "missing"
    if value is None:
        return {FieldKind.TEXT: "too long", FieldKind.ENUM: "not in list"}.get(
            field.kind, "bad format"
        )
    if field.kind in (FieldKind.INT, FieldKind.MONEY) and value < 0:
        return "negative"
    return (
        "not an object"
        if field.kind is FieldKind.JSON and not is_json_object(text)
        else None
    )


def audit_incoming_values(clinic):
    for line in (
        line for line in clinic.lines if line["table_name"] in BUSINESS_TABLE_NAMES
    ):
        table = TABLES[line["table_name"]]
        errors = {
            name: _get_validation_error(table[name], text)
            for name, text in offered(table, line).items()
        }
        if not is_json_object(line["payload"]):
            errors = {
                name: errors[name] for name in errors if name in (*line, table.key)
            }
            errors["payload"] = "malformed"
        location = {"line_id": line["line_id"], "table_name": table.name}
        yield from (
            location | {"column_name": column, "fault": error}
            for column, error in errors.items()
            if error
        )


def audit_incoming_keys(clinic):
    for table in map(TABLES.get, BUSINESS_TABLE_NAMES):
        lines = [line for line in clinic.lines if line["table_name"] == table.name]
        for column in (field.name for field in table.unique_fields):
            key_entries = [(row[column], None) for row in clinic[table.name].values()]
            key_entries += [
                (offered(table, line)[column], line["line_id"]) for line in lines
            ]
            groups = defaultdict(list)
            for value, line_id in key_entries:
                groups[normalise_text(value)].append((str(value), line_id))
            for key, occurrences in groups.items():
                line_ids = [
                    line_id for _, line_id in occurrences if line_id is not None
                ]
                if key is not None and line_ids and len(occurrences) > 1:
                    yield {
                        "table_name": table.name,
                        "column_name": column,
                        "key_value": min(text for text, _ in occurrences),
                        "stored_rows": len(occurrences) - len(line_ids),
                        "incoming_lines": len(line_ids),
                        "first_line_id": min(line_ids),
                    }


def audit_stored_values(clinic):
    for table in map(TABLES.get, BUSINESS_TABLE_NAMES):
        for key, row in clinic[table.name].items():
            errors = {
                field.name: _get_validation_error(field, row[field.name])
                for field in table.fields
            }
            if table.name == "clinical_notes" and has_invalid_heart_rate(
                row["document"]
            ):
                errors["document"] = "not derivable"
            if (
                table.name in COLLECTIONS[1:]
                and len(get_text_at_path(row["document"], "status") or "") > 40
            ):
                errors["document"] = "not derivable"
            location = {"table_name": table.name, "row_key": str(key)}
            yield from (
                location | {"column_name": column, "fault": error}
                for column, error in errors.items()
                if error
            )


def audit_unique_keys(clinic):
    for table in TABLES.values():
        for column in {table.key, *(field.name for field in table.unique_fields)}:
            counts = Counter(
                normalise_text(row[column]) for row in clinic[table.name].values()
            )
            counts.pop(None, None)
            yield {
                "table_name": table.name,
                "column_name": column,
                "distinct_values": len(counts),
                "repeated_values": sum(count > 1 for count in counts.values()),
                "surplus_rows": counts.total() - len(counts),
            }


def duplicate_patient_groups(clinic):
    patients_by_birth_date = defaultdict(list)
    for patient in clinic["patients"].values():
        patients_by_birth_date[patient["date_of_birth"]].append(patient)
    groups = {key: {key} for key in clinic["patients"]}
    for a, b in (
        pair
        for candidates in patients_by_birth_date.values()
        for pair in combinations(candidates, 2)
    ):
        names_match = all(
            normalise_text(a[name]) == normalise_text(b[name])
            for name in ("first_name", "last_name")
        )
        if names_match or (a["phone"] and a["phone"] == b["phone"]):
            merged_group = groups[a["patient_id"]] | groups[b["patient_id"]]
            groups.update(dict.fromkeys(merged_group, merged_group))
    for key, group in groups.items():
        if len(group) > 1:
            yield {"patient_id": key, "group_id": min(group), "group_size": len(group)}


def _walk_json(path, value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, "invalid" if value is ABSENT else type_names.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _walk_json(f"{path}.{key}", member)
    if isinstance(value, list):
        for element in value:
            yield from _walk_json(f"{path}[*]", element)


def document_path_profile(clinic):
    for name in COLLECTIONS:
        keys_by_path = defaultdict(list)
        for key, row in clinic[name].items():
            for typed_path in _walk_json("$", parse(row["document"])):
                keys_by_path[typed_path].append(key)
        for (path, json_type), keys in keys_by_path.items():
            counts = {"occurrences": len(keys), "documents": len(set(keys))}
            yield {
                "collection_name": name,
                "path": path,
                "json_type": json_type,
                **counts,
            }


def frequent_medication_sets(clinic):
    treatments_by_drug = defaultdict(set)
    treatments_with_drugs = set()
    for key, treatment in clinic["treatment_records"].items():
        medications = get_value_at_path(treatment["document"], "medications")
        for drug in medications if isinstance(medications, list) else ():
            if isinstance(drug, str):
                treatments_by_drug[drug].add(key)
                treatments_with_drugs.add(key)

    def extend_itemset(prefix, prefix_treatments):
        for drug in (
            drug for drug in treatments_by_drug if not prefix or drug > prefix[-1]
        ):
            treatments = prefix_treatments & treatments_by_drug[drug]
            itemset = [*prefix, drug]
            if (
                len(treatments) >= 5
                and 100 * len(treatments) >= len(treatments_with_drugs)
                and len(itemset) <= 5
            ):
                yield itemset, len(treatments)
                yield from extend_itemset(itemset, treatments)

    for drugs, count in extend_itemset([], treatments_with_drugs):
        if len(drugs) > 1:
            metrics = {
                "set_size": len(drugs),
                "treatments": count,
                "support": count / len(treatments_with_drugs),
            }
            yield {"medications": " + ".join(drugs), **metrics}
