"""Apply logged updates, patches, deletes and key changes in change log order.

Whether a statement's target row exists depends on other tables in one direction only. Patients have
no dependencies. Deletes cascade from patients to appointments, and from both to bills and documents.
A doctor or department can be deleted only once no rows reference it. Tables are therefore processed
in that order, using earlier results to determine *when* each row is deleted or no longer referenced.

Rows are identified by `origin`, their original key, and points in time by a statement's
`change_id`. Only deletes and key changes are replayed sequentially; everything else uses joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from wardbook import rules
from wardbook.functions.documents import BODY, json_is_object, with_parsed_json
from wardbook.functions.generated import with_generated_columns
from wardbook.functions.text import loose
from wardbook.functions.values import any_of
from wardbook.operators.joins import semi_join, aggregate_per_key, union_by_name
from wardbook.operators.merge import Merge
from wardbook.operators.ordered import (
    asof_join,
    find_skewed_groups,
    sum_before,
    with_running_aggregates,
)
from wardbook.operators.replay import replay
from wardbook.schema import (
    APPOINTMENTS,
    BILLING,
    BUSINESS_TABLES,
    CHANGE_LOG,
    COLLECTIONS,
    DEPARTMENTS,
    DOCTORS,
    NOTES,
    PATIENTS,
    TABLES,
    Table,
    get_child_tables,
)
from wardbook.session import map_concurrently
from wardbook.sources.database import REJECT_REASON, Changes, Database
from wardbook.sources.delivery import PAYLOAD, has_malformed_payload
from wardbook.sources.scratch import pin_as_table
from wardbook.sources.tables import get_distinct_requests
from wardbook.writes import updates
from wardbook.writes.deletes import RESTRICTED
from wardbook.writes.rekeying import (
    IS_REKEYED,
    MISSING_NEW_KEY,
    TAKEN_NEW_KEY,
    apply_key_mapping,
)
from wardbook.writes.screening import add_reject_reason
from wardbook.writes.statements import targets_table, target_id

_REKEYABLE_TABLES = (PATIENTS, APPOINTMENTS, DOCTORS)
_DELETABLE_TABLES = (*_REKEYABLE_TABLES, DEPARTMENTS, *COLLECTIONS)
_TABLES_BY_OP = {
    "update": [PATIENTS],
    "patch": [NOTES],
    "delete": _DELETABLE_TABLES,
    "rekey": _REKEYABLE_TABLES,
}
_ALWAYS, _NEVER = -(2**63), 2**63 - 1
_ORDER_COLUMN = CHANGE_LOG.order


@dataclass(frozen=True)
class _KeyReplayResult:
    """The result of replaying one table's deletes and key changes.

    Attributes:
        verdicts: `change_id`, `op`, `old_id`, `new_id`, `origin` and `reject_reason` per statement.
        removed: The `origin` and `removed_at` of each deleted row.
        owners: Maps each initial foreign key value (`id`) to the rekeyed or deleted row it references,
            effective from `since`. Orphans attach to the first row that is assigned their id.
    """

    verdicts: DataFrame
    removed: DataFrame
    owners: DataFrame


def replay_maintenance_log(db: Database, log: DataFrame) -> Changes:
    """Apply the log's standalone statements, except purges, as if executed sequentially.

    A rekeyed row matches only its new key, and a deleted row's key can be reused. Outcomes have
    `rows_affected`, including cascades; a statement that affects no rows has a `reject_reason`.
    """
    is_supported = any_of(
        (col("op") == op) & targets_table(t)
        for op in _TABLES_BY_OP
        for t in _TABLES_BY_OP[op]
    )
    log = pin_as_table(
        get_distinct_requests(log, CHANGE_LOG, isnull("txn_id") & is_supported)
    )
    replay_results: dict[Table, _KeyReplayResult] = {}
    deletions: dict[Table, DataFrame] = {}

    def replay_table(table: Table) -> None:
        if table.cascades:
            lifetimes = _with_removed_at(db, table, log, replay_results).withColumn(
                "needed_until", lit(_ALWAYS)
            )
        else:
            lifetimes = _with_referenced_until(db, table, deletions)
        replay_results[table] = _replay_key_changes(table, log, lifetimes)
        deletions[table] = replay_results[table].removed.withColumnRenamed(
            "origin", table.key
        )

    def find_deleted_rows(table: Table) -> tuple[Table, DataFrame]:
        deleted = _with_removed_at(db, table, log, replay_results).filter(
            col("removed_at") < _NEVER
        )
        return table, pin_as_table(deleted.select(table.key, "removed_at"))

    def replay_remaining_tables() -> None:
        replay_table(APPOINTMENTS)
        deletions.update(
            map_concurrently(db.spark, find_deleted_rows, (BILLING, *COLLECTIONS))
        )
        replay_table(DOCTORS)
        replay_table(DEPARTMENTS)

    replay_table(PATIENTS)
    independent_jobs = (
        lambda: updates.update_patients(
            db, _resolve_update_origins(log, replay_results[PATIENTS])
        ),
        lambda: updates.patch_clinical_notes(db, log),
        replay_remaining_tables,
    )
    updated, patched, _ = map_concurrently(
        db.spark, lambda job: job(), independent_jobs
    )
    updated_rows = {
        PATIENTS: updated.merged[PATIENTS.name].rows,
        NOTES: patched.merged[NOTES.name].rows,
    }
    key_mappings = {
        table.key: _net_key_changes(replay_results[table])
        for table in _REKEYABLE_TABLES
    }

    def build_merge(table: Table) -> tuple[str, Merge]:
        return table.name, _build_table_merge(
            db, table, updated_rows.get(table), deletions[table], key_mappings
        )

    is_unknown_patient = col(REJECT_REASON) == rules.UNKNOWN_PATIENT
    partial_outcomes = [
        updated.outcomes.select(
            _ORDER_COLUMN,
            when(is_unknown_patient, rules.NOT_FOUND)
            .otherwise(col(REJECT_REASON))
            .alias(REJECT_REASON),
            isnull(REJECT_REASON).cast("long").alias("rows"),
        ),
        _patch_outcomes(db, log, deletions[NOTES]),
        *(
            result.verdicts.select(_ORDER_COLUMN, REJECT_REASON)
            for result in replay_results.values()
        ),
        *(
            _count_rekeyed_rows(db, table, replay_results[table], deletions)
            for table in _REKEYABLE_TABLES
        ),
        *(
            deleted.selectExpr(f"removed_at as {_ORDER_COLUMN}", "1L as rows")
            for deleted in deletions.values()
        ),
    ]
    totals = (
        union_by_name(partial_outcomes)
        .groupBy(_ORDER_COLUMN)
        .agg(
            F.max(REJECT_REASON).alias(REJECT_REASON),
            F.sum("rows").alias("rows_affected"),
        )
    )
    outcomes = log.join(totals, _ORDER_COLUMN, "left").fillna(0, ["rows_affected"])
    outcomes = pin_as_table(
        add_reject_reason(outcomes, (col("rows_affected") == 0, rules.NOT_FOUND))
    )
    return Changes(
        outcomes, merged=dict(map_concurrently(db.spark, build_merge, BUSINESS_TABLES))
    )


def _is_op_on_table(op: str, table: Table) -> Column:
    return (col("op") == op) & targets_table(table)


def _with_removed_at(
    db: Database,
    table: Table,
    log: DataFrame,
    replay_results: dict[Table, _KeyReplayResult],
) -> DataFrame:
    """Return each row's key (also as `origin`) and when it is deleted by cascade or by text key."""
    df = db[table.name]
    delete_times = [lit(_NEVER), lit(None)]
    for parent in (TABLES[name] for name in table.parents if TABLES[name].cascades):
        deleted_parents = replay_results[parent].owners.join(
            replay_results[parent].removed, "origin"
        )
        deleted_parents = deleted_parents.select("id", "removed_at").toDF(
            parent.key, parent.name
        )
        df = df.join(deleted_parents, parent.key, "left")
        delete_times = [*delete_times, parent.name]
    if table in COLLECTIONS:
        deletes = log.filter(_is_op_on_table("delete", table)).withColumn(
            "_named", loose("text_key")
        )
        first_deletes = aggregate_per_key(
            deletes, ["_named"], F.min(_ORDER_COLUMN).alias("_deleted")
        )
        df = df.join(first_deletes, loose(table.key) == col("_named"), "left")
        delete_times.append("_deleted")
    origin = col(table.key).alias("origin")
    return df.select(table.key, origin, least(*delete_times).alias("removed_at"))


def _get_references(
    db: Database, parent: Table, deletions: dict[Table, DataFrame]
) -> DataFrame:
    """Return the foreign key and `removed_at` of every row that references `parent`."""
    return union_by_name(
        db[child.name]
        .join(deletions[child], child.key, "left")
        .select(parent.key, coalesce("removed_at", lit(_NEVER)).alias("removed_at"))
        for child in get_child_tables(parent)
    )


def _with_referenced_until(
    db: Database, table: Table, deletions: dict[Table, DataFrame]
) -> DataFrame:
    """Return each stored or referenced key, its `origin` if stored, and when its references end."""
    existing_keys = db[table.name].select(table.key, col(table.key).alias("origin"))
    return (
        union_by_name([existing_keys, _get_references(db, table, deletions)])
        .groupBy(table.key)
        .agg(
            F.max("origin").alias("origin"),
            coalesce(F.max("removed_at"), lit(_ALWAYS)).alias("needed_until"),
            lit(_NEVER).alias("removed_at"),
        )
    )


def _replay_key_changes(
    table: Table, log: DataFrame, lifetimes: DataFrame
) -> _KeyReplayResult:
    """Replay a table's deletes and key changes, given each key's `removed_at` and `needed_until`."""
    statements = log.filter(
        _is_op_on_table("delete", table) | _is_op_on_table("rekey", table)
    ).select(
        col(_ORDER_COLUMN).alias("turn"),
        "op",
        col(table.key).alias("old_id"),
        when(col("op") == "rekey", target_id(_REKEYABLE_TABLES, "new_")).alias(
            "new_id"
        ),
    )
    accessed_keys = array_compact(array("old_id", "new_id")).cast("array<string>")
    value = struct("origin", "removed_at", "needed_until").alias("value")
    initial_state = lifetimes.select(col(table.key).cast("string").alias("key"), value)
    empty_entry = {"origin": None, "removed_at": _NEVER, "needed_until": _ALWAYS}
    reasons = (rules.NOT_FOUND, RESTRICTED, MISSING_NEW_KEY, TAKEN_NEW_KEY)

    def apply_statement(
        statement: dict[str, Any], state: dict[str, Any]
    ) -> dict[str, Any]:
        change_id = statement["turn"]
        is_rekey = statement["op"] == "rekey"
        old_key, new_key = (*statement["keys"], None)[:2]
        old_entry = state.get(old_key, empty_entry)
        new_entry = state.get(new_key, empty_entry)
        failures = (
            old_entry["origin"] is None or old_entry["removed_at"] < change_id,
            not is_rekey and old_entry["needed_until"] > change_id,
            is_rekey and new_key is None,
            new_entry["origin"] is not None and new_entry["removed_at"] > change_id,
        )
        if any(failures):
            return {"reject_reason": reasons[failures.index(True)]}
        state[old_key] = empty_entry
        if is_rekey:
            state[new_key] = old_entry | {
                "needed_until": max(
                    old_entry["needed_until"], new_entry["needed_until"]
                )
            }
        return {"origin": old_entry["origin"]}

    requests = statements.filter(isnotnull("old_id")).withColumn("keys", accessed_keys)
    replayed = replay(
        requests,
        initial_state,
        apply_statement,
        f"struct<origin: long, {REJECT_REASON}: string>",
    )
    outcomes = pin_as_table(
        statements.join(replayed, "turn").select(
            col("turn").alias(_ORDER_COLUMN), "op", "old_id", "new_id", "verdict.*"
        )
    )
    direct_deletes = outcomes.filter("origin is not null and op = 'delete'")
    cascaded_deletes = lifetimes.filter(col("removed_at") < _NEVER).select(
        "origin", "removed_at"
    )
    all_deletes = cascaded_deletes.union(direct_deletes.select("origin", _ORDER_COLUMN))
    deleted = pin_as_table(
        all_deletes.groupBy("origin").agg(F.min("removed_at").alias("removed_at"))
    )

    rekeys = _applied_rekeys(outcomes)
    original_keys = rekeys.select("origin").union(deleted.select("origin"))
    assignments = rekeys.select("new_id", _ORDER_COLUMN, "origin").toDF(
        "id", "since", "origin"
    )
    assignments = assignments.union(
        original_keys.select("origin", lit(_ALWAYS), "origin")
    )
    first_assignments = assignments.groupBy("id").agg(
        F.min(struct("since", "origin")).alias("first")
    )
    return _KeyReplayResult(
        outcomes, deleted, pin_as_table(first_assignments.select("id", "first.*"))
    )


def _applied_rekeys(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("origin is not null and op = 'rekey'")


def _net_key_changes(result: _KeyReplayResult) -> DataFrame:
    final_ids = (
        _applied_rekeys(result.verdicts)
        .groupBy("origin")
        .agg(max_by("new_id", _ORDER_COLUMN).alias("new_id"))
    )
    net_changes = result.owners.join(final_ids, "origin").select(
        col("id").alias("old_id"), "new_id"
    )
    return pin_as_table(net_changes.filter("old_id != new_id"))


def _count_rekeyed_rows(
    db: Database,
    table: Table,
    result: _KeyReplayResult,
    deletions: dict[Table, DataFrame],
) -> DataFrame:
    """Count the rows each key change affects: its target and those referencing it at that time."""
    rekeys = _applied_rekeys(result.verdicts).select("origin", _ORDER_COLUMN)
    owners = semi_join(result.owners, rekeys.select("origin")).withColumnRenamed(
        "id", table.key
    )
    references = (
        _get_references(db, table, deletions)
        .join(owners, table.key)
        .filter("since < removed_at")
    )
    delta_expr = expr(
        f"stack(2, since, count, removed_at, -count) as ({_ORDER_COLUMN}, cells)"
    )
    deltas = (
        references.groupBy("origin", "since", "removed_at")
        .count()
        .select("origin", delta_expr)
    )
    events = pin_as_table(union_by_name([rekeys, deltas]))
    aggregates = {"held": sum_before(col("cells"))}
    skewed_groups = find_skewed_groups(events.select("origin"))
    counted = with_running_aggregates(
        events,
        ["origin"],
        [_ORDER_COLUMN, isnotnull("cells")],
        aggregates,
        skewed_groups,
    )
    return counted.filter(isnull("cells")).select(
        _ORDER_COLUMN, (col("held") + 1).alias("rows")
    )


def _resolve_update_origins(
    log: DataFrame, patient_result: _KeyReplayResult
) -> DataFrame:
    """Replace each update's `patient_id` with the original key of the row it matches at that time."""
    assignment_expr = expr(
        "stack(2, old_id, null, new_id, origin) as (patient_id, tenant)"
    )
    key_history = patient_result.verdicts.filter(isnotnull("origin"))
    key_history = key_history.select(
        col(_ORDER_COLUMN).alias("since"), assignment_expr
    ).dropna(subset=[PATIENTS.key])
    requests = log.filter(_is_op_on_table("update", PATIENTS) & isnotnull(PATIENTS.key))
    skewed_groups = find_skewed_groups(
        log.filter(targets_table(PATIENTS)).select(PATIENTS.key)
    )
    joined = asof_join(
        requests, key_history, PATIENTS.key, _ORDER_COLUMN, "since", skewed_groups
    )
    origin = when(isnull("since"), col(PATIENTS.key)).otherwise(col("tenant"))
    return pin_as_table(joined.withColumn(PATIENTS.key, origin).select(log.columns))


def _patch_outcomes(db: Database, log: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return each patch's reject reason or row count, based on the notes that exist at that time."""
    patches = log.filter(_is_op_on_table("patch", NOTES)).withColumn(
        "_note", loose("text_key")
    )
    validated = add_reject_reason(
        with_parsed_json(patches, "payload", PAYLOAD),
        (has_malformed_payload(), rules.MALFORMED),
        (rules.violates_generated_column(NOTES, PAYLOAD), rules.INVALID_VALUE),
    )
    notes = semi_join(
        db[NOTES.name].withColumn("_note", loose(NOTES.key)), patches.select("_note")
    )
    note_lifetimes = aggregate_per_key(
        with_parsed_json(notes.join(deleted, NOTES.key, "left"), "document", BODY),
        ["_note", "removed_at"],
        count_if(json_is_object(BODY)).alias("objects"),
    )
    matched = validated.join(note_lifetimes, "_note").filter(
        f"removed_at is null or removed_at > {_ORDER_COLUMN}"
    )
    row_count = F.sum(when(isnull(REJECT_REASON), col("objects"))).alias("rows")
    outcomes = matched.groupBy(_ORDER_COLUMN, REJECT_REASON).agg(row_count)
    return add_reject_reason(outcomes, (col("rows") == 0, rules.NOT_AN_OBJECT))


def _build_table_merge(
    db: Database,
    table: Table,
    updated: DataFrame | None,
    deleted: DataFrame,
    key_mappings: dict[str, DataFrame],
) -> Merge:
    """Combine a table's updated, rekeyed and deleted rows into a single merge."""
    df = db[table.name].withColumn("_edited", lit(False))
    if updated is not None:
        df = Merge.of(updated.withColumn("_edited", lit(True)), table.key)(df)
    df = df.join(deleted, table.key, "left").withColumn("_origin", col(table.key))
    is_changed = col("_edited") | col(IS_REKEYED) | isnotnull("removed_at")
    changed = pin_as_table(apply_key_mapping(df, key_mappings).filter(is_changed))
    upserts = changed.filter(isnull("removed_at"))
    return Merge(
        changed.select(col("_origin").alias(table.key)),
        upserts if updated is None else with_generated_columns(upserts, table.name),
    )
