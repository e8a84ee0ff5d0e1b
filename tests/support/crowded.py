"""Generate a small, very dirty synthetic clinic dataset. No person or record in it is real.

Ids, emails, slots and savepoint names have low cardinality, so that requests conflict with and
depend on each other far more often than in realistic data. Text and JSON are corrupted on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from wardbook.schema import APPOINTMENT_STATUSES, TABLES, Field, FieldKind

TABLE_SIZES = {"departments": 8, "doctors": 14, "patients": 40, "appointments": 150}

_START_TIME = dt.datetime(2025, 7, 1, tzinfo=dt.UTC)
_INVALID_JSON_OBJECTS = [
    "",
    "{",
    '{"status": "x"} x',
    '{"a": 1}{"b": 2}',
    "[1]",
    '"text"',
    "null",
    "7",
]
_DRUGS = ["Aa 5mg", "Bb 5mg", "bb 5mg", "Cc 1µg", "Dd + Ee", "Ff", "Gg"]
_LAB_STATUSES = ["Normal - Reviewed", "Abnormal - Reviewed", "Pending Review"]
_EDGE_CASE_VALUES = {
    FieldKind.INT: [
        "-3",
        "ten",
        "1234567890",
        "+1",
        "1.0",
        " 1",
        "1\n",
        "-0",
        7,
        True,
        "٣",
    ],
    FieldKind.MONEY: [
        "-0.004",
        "-0.005",
        "999999.994",
        "999999.995",
        "1e2",
        ".5",
        "5.",
        "1,5",
        12.5,
    ],
    FieldKind.DATE: [
        "2025-02-30",
        "0000-01-01",
        "0001-01-01",
        "2025-7-1",
        "2025-07-02",
        "2025-07-01 ",
    ],
    FieldKind.TIME: [
        "9:30",
        "24:00",
        "9:60",
        "09:30:60",
        "9:5",
        "7:05:09",
        "009:30",
        "9:30\n",
    ],
    FieldKind.ENUM: ["", "n/a", " Male", 1],
}


class _DataGenerator(random.Random):
    def rarely(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def respelled(self, text):
        accented = (text.replace("a", "á"), text.replace("e", "é"))
        return self.rarely(
            text, text.upper(), f"{text}  ", f" {text}", *accented, chance=0.25
        )

    def some_id(self, table, spare=0.2):
        """Return a random id from the table's range extended by `spare`, skewed to hot key 1."""
        return self.rarely(
            self.randint(1, int(TABLE_SIZES[table] * (1 + spare))), 1, chance=0.15
        )

    def working_doctor(self):
        return self.rarely(self.randint(1, 6), 99, chance=0.05)

    def text_key(self, table):
        prefixes = {
            "clinical_notes": "note_app_",
            "lab_results": "lab_",
            "treatment_records": "care_",
        }
        if table in prefixes:
            return self.respelled(f"{prefixes[table]}{self.randint(1, 120)}")
        return self.respelled(
            self.choice(["lab_results", "clinical_notes", "scans", "letters"])
        )

    def day(self):
        return dt.date(2025, 7, 1) + dt.timedelta(
            self.choice([-95, -61, -31, -30, -9, -1, 0, 3])
        )

    def value(self, field: Field):
        """Generate a value that conforms to the type of `field`."""
        if field.optional and self.random() < 0.2:
            return None
        if field.parent:
            is_doctor = field.parent == "doctors"
            return self.working_doctor() if is_doctor else self.some_id(field.parent)
        text_choices = {
            "email": [f"a{self.randint(1, 60)}@example.org"],
            "department_name": [f"Ward {self.randint(1, 20)}"],
            "phone": ["", "000", *map(str, range(12))],
            "first_name": ["Ada", "Bea", "Йена", "Иена"],
            "insurance_provider": ["", "  ", "Alpha", "Beta"],
            "treatment_type": ["Medication", "Medication", "Therapy"],
        }
        if field.name == "date_of_birth":
            birth_date = dt.date(1980, 1, self.randint(1, 3))
            return self.rarely(birth_date, dt.date(2025, 7, 3), chance=0.2)
        return {
            FieldKind.INT: lambda: self.randint(0, 40),
            FieldKind.MONEY: lambda: Decimal(
                self.choice([0, 1050, 1050, 20001, 99999999])
            )
            / 100,
            FieldKind.DATE: self.day,
            FieldKind.TIME: lambda: f"{self.randint(8, 12):02}:00:00",
            FieldKind.ENUM: lambda: self.rarely(
                self.choice(field.choices), field.choices[0], chance=0.3
            ),
            FieldKind.TEXT: lambda: self.respelled(
                self.choice(text_choices.get(field.name, ["a", "e"]))
            ),
        }[field.kind]()

    def offered(self, field: Field):
        """Generate a raw payload value for `field`, occasionally null or invalid."""
        value = self.value(field)
        text = None if value is None else str(value)
        text = self.respelled(text) if field.kind is FieldKind.ENUM else text
        edge_cases = _EDGE_CASE_VALUES.get(field.kind) or [
            "🙂" * field.width,
            "x" * (field.width + 1),
            "",
            5,
        ]
        return self.rarely(
            text,
            None,
            *edge_cases,
            chance=0.04 if field.kind is FieldKind.TEXT else 0.12,
        )

    def as_json(self, members, skip=0.02):
        sampled_members = {
            key: value for key, value in members.items() if self.random() >= skip
        }
        text = json.dumps(sampled_members, ensure_ascii=self.random() < 0.5)
        return self.rarely(
            text, text[:-1], f" {text}\n", *_INVALID_JSON_OBJECTS, chance=0.08
        )

    def members(self, table):
        if table == "clinical_notes":
            heart_rate = self.rarely(
                self.randint(50, 99), "072", 72.5, 72.0, -1, "x", None, chance=0.25
            )
            vitals = {
                "heart_rate_bpm": heart_rate,
                "blood_pressure": self.rarely("120/80", None, 120),
            }
            return {
                "subjective": self.rarely('Feels "off"\\ é', None, "", 3, chance=0.2),
                "vitals": self.rarely(vitals, "not taken", None, {}, [vitals]),
                "follow_up_required": self.choice(
                    [True, True, False, "true", "TRUE", 1, None]
                ),
                "follow_up_weeks": self.choice([0, 1, 4, "2", "2-3", 1000, None]),
                "doctor_comment": self.choice(["Rest.", "null", None]),
            }
        if table == "treatment_records":
            drugs = self.choices([*_DRUGS, None, 5], k=self.randint(0, 9))
            return {
                "status": self.rarely(
                    self.respelled("Active"), "Stopped", None, "s" * 41, chance=0.2
                ),
                "medications": self.rarely(
                    drugs, {"a": 1, "b": 2, "c": 3}, "Ff", None, chance=0.2
                ),
            }
        readings = {
            "hgb": self.choice([12, 12.5, -0.25, 1e-7]),
            "a.b": 1,
            "a": {"b": [[], {}]},
        }
        readings["ph"] = self.choice([7, "7", None, True])
        return {
            "status": self.rarely(
                self.respelled(self.choice(_LAB_STATUSES)), None, "s" * 41, 1
            ),
            "findings": self.choice(["Fine.", None]),
            "results": self.rarely(readings, [1, 2], "none", None, chance=0.2),
        }

    def stored_rows(self, table):
        if table.name in TABLE_SIZES:
            keys = [key for key in range(1, TABLE_SIZES[table.name] + 1) if key % 7]
        elif table.name == "billing":
            keys = range(3, 120, 2)
        else:
            sample_size = 90 if table.foreign_keys else 4
            keys = sorted({self.text_key(table.name) for _ in range(sample_size)})
        appointment_ids = self.sample(range(1, 170), len(keys))
        for key, appointment_id in zip(keys, appointment_ids):
            row = {table.key: key}
            for field in table.fields[1:]:
                if field.kind is FieldKind.JSON:
                    row[field.name] = self.as_json(self.members(table.name), skip=0.1)
                else:
                    row[field.name] = (
                        appointment_id
                        if field.unique and field.parent
                        else self.value(field)
                    )
            yield row

    def line(self):
        table = self.choice(list(TABLES.values()))
        line = {"table_name": self.rarely(table.name, "Patients", chance=0.02)}
        payload = {"x": 1}
        for field in table.supplied:
            if field.kind is FieldKind.JSON:
                document = self.as_json(self.members(table.name), skip=0.1)
                line["document"] = self.rarely(document, None, chance=0.03)
            elif field.kind is FieldKind.ID:
                id_value = (
                    self.value(field)
                    if field.parent
                    else self.some_id(table.name, spare=1.5)
                )
                line[field.name] = self.rarely(id_value, None, chance=0.03)
            elif field.name == table.key:
                line["text_key"] = self.rarely(
                    self.text_key(table.name), None, "k" * 51, ""
                )
            else:
                payload[field.name] = self.offered(field)
        if table.name == "billing" and self.random() < 0.8:
            appointment = self.choice(self.appointments)
            line.update(
                patient_id=appointment["patient_id"],
                appointment_id=appointment["appointment_id"],
            )
        return line | {"payload": self.rarely(self.as_json(payload), None, chance=0.02)}

    def call(self, index):
        patients = TABLES["patients"]
        appointments = TABLES["appointments"]
        person = {field.name: self.value(field) for field in patients.fields[1:-1]}
        person["gender"] = self.respelled(person["gender"])
        booking = {
            name: self.value(appointments[name])
            for name in ("appointment_date", "reason")
        }
        booking["appointment_time"] = self.value(appointments["appointment_time"])
        amount = self.rarely(
            Decimal("12.50"), Decimal("-0.01"), Decimal(10**6), Decimal(0)
        )
        results = self.choice(
            ['{"a": 1, "a": 2.5}', "[1]", "null", '"x"', " 3 ", "{}", "", "1 2"]
        )
        structs = {
            "person": person,
            "booking": booking,
            "payment": {"amount_eur": amount, "payment_method": self.respelled("Cash")},
            "note": {
                "subjective": self.choice(["", 'Says "ouch"\n', "é" * 500]),
                "blood_pressure": "120/80",
                "heart_rate_bpm": self.rarely(index, -1, 0, 2**31 - 1),
                "follow_up_required": self.randint(0, 2),
                "follow_up_weeks": 2,
                "doctor_comment": "Rest.",
            },
            "lab": {
                "lab_id": self.text_key("lab_results"),
                "test_type": self.respelled("Panel"),
                "status": self.respelled(self.choice(_LAB_STATUSES)),
                "findings": "Fine.",
                "results_text": results,
            },
        }
        for struct in structs.values():
            name = self.choice(list(struct))
            oversized_values = (
                ["x" * 501]
                if isinstance(struct[name], str) and "time" not in name
                else []
            )
            struct[name] = self.rarely(
                struct[name], None, *oversized_values, chance=0.15
            )
        procedures = ["book_appointment", "register_and_book", "complete_visit"] * 2
        procedures += ["save_clinical_note", "save_lab_result", "patient_profile"]
        return {
            "procedure_name": self.rarely(
                self.choice(procedures), "Complete_Visit", chance=0.02
            ),
            "patient_id": self.rarely(
                self.some_id("patients", spare=1), None, chance=0.03
            ),
            "doctor_id": self.rarely(self.working_doctor(), None, chance=0.03),
            "appointment_id": self.rarely(
                self.some_id("appointments", spare=0.3), None
            ),
            "booking_call_id": self.rarely(
                None, _make_feed_id(index + self.randint(-30, 3)), chance=0.25
            ),
            **{
                name: self.rarely(struct, None, chance=0.03)
                for name, struct in structs.items()
            },
        }

    def statement(self):
        ids = {
            TABLES[n].key: self.rarely(self.some_id(n), None, chance=0.04)
            for n in TABLE_SIZES
        }
        if self.random() < 0.55:
            return ids | self.transaction_step()
        tables_by_op = {
            "update": ["patients"] * 16,
            "patch": ["clinical_notes"] * 14,
            "delete": [*TABLES, *["doctors", "departments"] * 4],
            "purge": ["patients", "appointments", "lab_results"],
            "rekey": ["patients", "doctors", "appointments"] * 8 + ["billing"],
        }
        op, table = self.choice(
            [(op, name) for op, names in tables_by_op.items() for name in names]
        )
        fields = TABLES["patients"].fields[3:]
        if op == "patch":
            members = self.members(table)
        else:
            members = {field.name: self.offered(field) for field in fields}
        for name in ("patients", "doctors", "appointments"):
            new_id = self.some_id(name, spare=0.4)
            ids[f"new_{TABLES[name].key}"] = self.rarely(new_id, None, chance=0.04)
        return ids | {
            "op": op,
            "table_name": self.rarely(table, None, chance=0.02),
            "text_key": self.rarely(self.text_key(table), None, "note_app_1"),
            "payload": self.rarely(self.as_json(members, skip=0.6), None, chance=0.02),
        }

    def transaction_step(self):
        txn_id = self.rarely(self.randint(2, 12), 1, chance=0.35)
        ops = ["insert", "update", "savepoint", "rollback_to"] * 8 + ["begin", "delete"]
        fields = TABLES["appointments"].fields[3:]
        payload = {field.name: self.offered(field) for field in fields}
        return {
            "txn_id": txn_id,
            "op": self.choice(
                ops if txn_id == 1 else [*ops, "commit", "commit", "rollback"]
            ),
            "savepoint_name": self.choice(["a", "b", "c", "A", None]),
            "table_name": self.rarely("appointments", "patients", None),
            "payload": self.as_json(
                payload | {"status": self.choice(APPOINTMENT_STATUSES)}
            ),
        }

    def feed(self, rows, id_column, time_column=None):
        """Assign ids and optional timestamps, duplicate 10% of the rows and shuffle in place."""
        for index, row in enumerate(rows):
            row[id_column] = _make_feed_id(index)
            if time_column:
                row[time_column] = _START_TIME + dt.timedelta(
                    minutes=15 * (index - self.randint(0, 4))
                )
        rows += self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def _make_feed_id(index):
    return 10**12 + index**3


def generate_crowded_clinic(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables and three feeds, deterministically for a given seed."""
    generator = _DataGenerator(seed)
    data = {name: list(generator.stored_rows(table)) for name, table in TABLES.items()}
    generator.appointments = data["appointments"]
    calls = [generator.call(index) for index in range(600)]
    log = [*(generator.statement() for _ in range(900)), {"txn_id": 1, "op": "commit"}]
    return data | {
        "procedure_calls": generator.feed(calls, "call_id", "called_at"),
        "incoming_rows": generator.feed(
            [generator.line() for _ in range(800)], "line_id"
        ),
        "change_log": generator.feed(log, "change_id", "logged_at"),
    }


def generate_registration_log(seed: int) -> list[dict]:
    """Generate interleaved patient and appointment transactions with many id and email conflicts."""
    generator, changes = _DataGenerator(seed), []
    for _ in range(500):
        table = TABLES[generator.choice(["patients", "appointments"])]
        ids = {
            TABLES[name].key: generator.some_id(name, spare=0.6) for name in TABLE_SIZES
        }
        values = {
            f.name: generator.offered(f)
            for f in table.fields
            if f.kind is not FieldKind.ID
        }
        change = {
            "op": generator.choice(["insert", "update"]),
            "payload": generator.as_json(values, skip=0),
        }
        changes.append(
            ids
            | change
            | {"txn_id": generator.randint(1, 30), "table_name": table.name}
        )
    commits = [
        {"txn_id": txn_id, "op": "commit"}
        for txn_id in generator.sample(range(1, 31), 27)
    ]
    return generator.feed(changes + commits, "change_id", "logged_at")
