"""Export one nested JSON record per patient profile call."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame

from wardbook.operators.joins import aggregate_per_key
from wardbook.reports.patients import patient_records
from wardbook.sources.database import Database
from wardbook.sources.files import Folder
from wardbook.sources.scratch import pin_as_table
from wardbook.sources.tables import FORMATS, read_files
from wardbook.writes.bookings import get_procedure_calls

RECORDS = "patient_records"


def export_patient_records(db: Database, calls: DataFrame, target: str) -> DataFrame:
    """Write a JSON line per `patient_profile` call for an existing patient, and read them back.

    Each line has `call_id`, `patient_id` and `record`. A patient's record is built once, however
    many calls request it. `<target>/patient_records` holds only the latest export, so any JSON
    Lines reader can consume it. The previous export is archived under `<target>/_earlier`.
    """
    profile_calls = get_procedure_calls(calls, "patient_profile").select(
        "call_id", "patient_id"
    )
    patient_ids = pin_as_table(aggregate_per_key(profile_calls, ["patient_id"]))
    # Rebalance to give the join a fresh shuffle, so AQE can split a skewed patient_id.
    records = patient_records(db, patient_ids).hint("rebalance")
    export_df = profile_calls.join(records, "patient_id").select(
        "call_id", "patient_id", "record"
    )
    target_folder = Folder(db.spark, target)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    export_df.write.options(**FORMATS["json"]).json(f"{target}/{staging_dir}")
    if target_folder.has(RECORDS):
        target_folder.move(
            RECORDS, f"_earlier/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
        )
    target_folder.move(staging_dir, RECORDS)
    return read_files(db.spark, [f"{target}/{RECORDS}"], export_df.schema, "json")
