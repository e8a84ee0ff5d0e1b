"""Schema definitions for the clinic database and the feeds that modify it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Default as-of date for the query entry points that read a data directory.
DEFAULT_AS_OF = dt.date(2025, 7, 1)

# Allowed values of the enum columns, spelled exactly as stored.
GENDERS = ("Male", "Female")
APPOINTMENT_STATUSES = ("Completed", "Scheduled", "Cancelled", "No-show")
PAYMENT_METHODS = ("Insurance", "Credit Card", "Cash", "Bank Transfer")
PAYMENT_STATUSES = ("Paid", "Pending", "Overdue", "Partially Paid")
MODELLING_CHOICES = ("Embedded JSON document", "Referenced relational link")

COMPLETED, SCHEDULED, CANCELLED, NO_SHOW = APPOINTMENT_STATUSES
PAID, PENDING, OVERDUE, PARTIALLY_PAID = PAYMENT_STATUSES

# Review states stored in a lab document's `status` field.
LAB_NORMAL = "Normal - Reviewed"
LAB_ABNORMAL = "Abnormal - Reviewed"
LAB_PENDING = "Pending Review"


class FieldKind(Enum):
    """A column's logical type, which determines its Spark type and valid input strings."""

    ID = auto()
    INT = auto()
    MONEY = auto()
    DATE = auto()
    TIME = auto()
    TEXT = auto()
    ENUM = auto()
    JSON = auto()

    @property
    def data_type(self) -> DataType:
        non_string_types = {
            FieldKind.ID: LongType(),
            FieldKind.INT: IntegerType(),
            FieldKind.MONEY: DecimalType(8, 2),
            FieldKind.DATE: DateType(),
        }
        return non_string_types.get(self, StringType())


@dataclass(frozen=True)
class Field:
    """A column definition. `assigned` columns auto-increment on insert and take no input value."""

    name: str
    kind: FieldKind
    width: int | None = None
    choices: tuple[str, ...] = ()
    optional: bool = False
    unique: bool = False
    assigned: bool = False
    default: str | None = None
    parent: str | None = None

    @property
    def data_type(self) -> DataType:
        return self.kind.data_type


@dataclass(frozen=True)
class Table:
    """A table definition. Its first field is the primary key.

    If `cascades` is set, deletes cascade to child rows (ON DELETE CASCADE); otherwise child rows
    block the delete (ON DELETE RESTRICT).
    """

    name: str
    fields: tuple[Field, ...]
    cascades: bool = False

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.data_type) for f in self.fields])

    @property
    def supplied(self) -> list[Field]:
        """The fields whose values the caller supplies on insert."""
        return [field for field in self.fields if not field.assigned]

    @property
    def unique_fields(self) -> list[Field]:
        """The supplied fields with a unique constraint, primary key first."""
        return [
            field for field in self.supplied if field.unique or field.name == self.key
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        return [field.parent for field in self.foreign_keys]


_PATIENT_FK = Field("patient_id", FieldKind.ID, parent="patients")
_DOCTOR_FK = Field("doctor_id", FieldKind.ID, parent="doctors")
_APPOINTMENT_FK = Field("appointment_id", FieldKind.ID, parent="appointments")
_NAME_FIELDS = (
    Field("first_name", FieldKind.TEXT, 50),
    Field("last_name", FieldKind.TEXT, 50),
)
_CONTACT_FIELDS = (
    Field("phone", FieldKind.TEXT, 25, optional=True),
    Field("email", FieldKind.TEXT, 100, optional=True, unique=True),
)


def _define_collection(name: str, key: str, *extra_fields: Field) -> Table:
    foreign_keys = (_PATIENT_FK, _DOCTOR_FK, _APPOINTMENT_FK)
    return Table(
        name,
        (
            Field(key, FieldKind.TEXT, 20),
            *foreign_keys,
            *extra_fields,
            Field("document", FieldKind.JSON),
        ),
    )


DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", FieldKind.ID),
        Field("department_name", FieldKind.TEXT, 100, unique=True),
        Field("location", FieldKind.TEXT, 100),
        Field("phone_extension", FieldKind.TEXT, 10, optional=True),
    ),
)
DOCTORS = Table(
    "doctors",
    (
        Field("doctor_id", FieldKind.ID),
        *_NAME_FIELDS,
        Field("specialization", FieldKind.TEXT, 60),
        Field("department_id", FieldKind.ID, parent="departments"),
        *_CONTACT_FIELDS,
        Field("years_experience", FieldKind.INT, default="0"),
    ),
)
PATIENTS = Table(
    "patients",
    (
        Field("patient_id", FieldKind.ID),
        *_NAME_FIELDS,
        Field("date_of_birth", FieldKind.DATE),
        Field("gender", FieldKind.ENUM, choices=GENDERS),
        *_CONTACT_FIELDS,
        Field("address", FieldKind.TEXT, 255, optional=True),
        Field("blood_type", FieldKind.TEXT, 3, optional=True),
        Field("insurance_provider", FieldKind.TEXT, 60, optional=True),
        Field("registration_date", FieldKind.DATE),
    ),
    cascades=True,
)
APPOINTMENTS = Table(
    "appointments",
    (
        Field("appointment_id", FieldKind.ID),
        _PATIENT_FK,
        _DOCTOR_FK,
        Field("appointment_date", FieldKind.DATE),
        Field("appointment_time", FieldKind.TIME),
        Field("status", FieldKind.ENUM, choices=APPOINTMENT_STATUSES),
        Field("reason", FieldKind.TEXT, 255, optional=True),
    ),
    cascades=True,
)
BILLING = Table(
    "billing",
    (
        Field("bill_id", FieldKind.ID, assigned=True),
        _PATIENT_FK,
        Field("appointment_id", FieldKind.ID, parent="appointments", unique=True),
        Field("amount_eur", FieldKind.MONEY),
        Field("payment_method", FieldKind.ENUM, choices=PAYMENT_METHODS),
        Field("payment_status", FieldKind.ENUM, choices=PAYMENT_STATUSES),
        Field("billing_date", FieldKind.DATE),
    ),
)
NOTES = _define_collection(
    "clinical_notes", "note_id", Field("visit_date", FieldKind.DATE)
)
TREATMENTS = _define_collection(
    "treatment_records", "treatment_id", Field("treatment_type", FieldKind.TEXT, 30)
)
LABS = _define_collection(
    "lab_results",
    "lab_id",
    Field("test_type", FieldKind.TEXT, 50),
    Field("test_date", FieldKind.DATE),
)
CATALOG = Table(
    "document_collection_catalog",
    (
        Field("collection_name", FieldKind.TEXT, 50),
        Field("business_reason", FieldKind.TEXT, 255),
        Field("example_document", FieldKind.JSON),
        Field("modelling_choice", FieldKind.ENUM, choices=MODELLING_CHOICES),
    ),
)

COLLECTIONS = (NOTES, TREATMENTS, LABS)
# In dependency order: parent tables come before the tables that reference them.
BUSINESS_TABLES = (DEPARTMENTS, DOCTORS, PATIENTS, APPOINTMENTS, BILLING, *COLLECTIONS)
TABLES = {table.name: table for table in (*BUSINESS_TABLES, CATALOG)}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables that reference `parent`. Their foreign key always shares its key's name."""
    return [table for table in BUSINESS_TABLES if parent.name in table.parents]


@dataclass(frozen=True)
class Feed:
    """A feed of pending requests. `order` names the ID column, which also sets execution order."""

    name: str
    order: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


CALLS = Feed(
    "procedure_calls",
    "call_id",
    """
    call_id bigint, called_at timestamp, procedure_name string,
    patient_id bigint, doctor_id bigint, appointment_id bigint, booking_call_id bigint,
    person struct<first_name: string, last_name: string, date_of_birth: date, gender: string,
                  phone: string, email: string, address: string, blood_type: string,
                  insurance_provider: string>,
    booking struct<appointment_date: date, appointment_time: string, reason: string>,
    payment struct<amount_eur: decimal(12,2), payment_method: string>,
    note struct<subjective: string, blood_pressure: string, heart_rate_bpm: int,
                follow_up_required: int, follow_up_weeks: int, doctor_comment: string>,
    lab struct<lab_id: string, test_type: string, status: string, findings: string,
               results_text: string>
    """,
)
DELIVERY = Feed(
    "incoming_rows",
    "line_id",
    """
    line_id bigint, table_name string,
    department_id bigint, doctor_id bigint, patient_id bigint, appointment_id bigint,
    text_key string, payload string, document string
    """,
)
CHANGE_LOG = Feed(
    "change_log",
    "change_id",
    """
    change_id bigint, logged_at timestamp, txn_id bigint, op string, savepoint_name string,
    table_name string,
    department_id bigint, doctor_id bigint, patient_id bigint, appointment_id bigint,
    text_key string, new_doctor_id bigint, new_patient_id bigint, new_appointment_id bigint,
    payload string
    """,
)
DEPARTMENT_MOVES = Feed(
    "department_moves", "move_id", "move_id bigint, old_id bigint, new_id bigint"
)
