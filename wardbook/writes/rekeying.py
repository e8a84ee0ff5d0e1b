"""Update primary keys and cascade the changes to the foreign keys that reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
)

from wardbook.functions.values import row_identifier_columns
from wardbook.operators.components import connected_components
from wardbook.operators.contention import BLOCKED_BY, key_condition, resolve_conflicts
from wardbook.operators.joins import aggregate_per_key, union_by_name, with_match
from wardbook.operators.merge import Merge
from wardbook.operators.ordered import (
    find_skewed_groups,
    last_before,
    with_running_aggregates,
)
from wardbook.schema import (
    APPOINTMENTS,
    BUSINESS_TABLES,
    CHANGE_LOG,
    DEPARTMENT_MOVES,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    Table,
)
from wardbook.session import map_concurrently
from wardbook.sources.database import REJECT_REASON, Changes, Database, accepted
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.screening import add_reject_reason
from wardbook.writes.statements import targets_table, statements, target_id

UNKNOWN_OLD_KEY = "old key does not exist"
MISSING_NEW_KEY = "new key is missing"
TAKEN_NEW_KEY = "new key is taken"

IS_REKEYED = "_is_moved"


def change_keys_with_cascade(db: Database, log: DataFrame) -> Changes:
    """Apply the log's `rekey` statements on patients, doctors and appointments."""
    tables = (PATIENTS, DOCTORS, APPOINTMENTS)
    id_columns = {"old_id": target_id(tables), "new_id": target_id(tables, "new_")}
    moves = statements(log, "rekey", tables).withColumns(id_columns)
    return change_keys(db, moves, CHANGE_LOG.order, tables)


def change_department_keys(db: Database, moves: DataFrame) -> Changes:
    """Apply key changes (`move_id`, `old_id`, `new_id`) to departments and their doctors."""
    moves = moves.dropDuplicates([DEPARTMENT_MOVES.order])
    department_moves = moves.withColumn("table_name", lit(DEPARTMENTS.name))
    return change_keys(db, department_moves, DEPARTMENT_MOVES.order, [DEPARTMENTS])


def change_keys(
    db: Database, moves: DataFrame, order_column: str, tables: Sequence[Table]
) -> Changes:
    """Apply key changes (`table_name`, `old_id`, `new_id`) ordered by a unique bigint column.

    When a change is applied, its old key must exist and its new key must be unused, so keys can be
    changed repeatedly, swapped via a temporary key or reused. Changes are first reduced to one net
    change per key, so that each row is rewritten once. `details` lists each changed cell as
    `table_name`, `row_key` (the row's original key), `column_name`, `old_id` and `new_id`.
    """
    outcomes = materialise(_validate_key_changes(db, moves, order_column, tables))
    net_changes = pin_as_table(_net_key_changes(accepted(outcomes), order_column))
    key_mappings = {
        table.key: net_changes.filter(targets_table(table)).drop("table_name")
        for table in tables
    }
    affected_tables = [
        table
        for table in BUSINESS_TABLES
        if not key_mappings.keys().isdisjoint(table.columns)
    ]
    merges = build_rekey_merges(db, affected_tables, key_mappings)
    return Changes(
        outcomes,
        merged=merges,
        details=_changed_cells(db, affected_tables, key_mappings),
    )


def build_rekey_merges(
    db: Database, tables: Sequence[Table], key_mappings: Mapping[str, DataFrame]
) -> dict[str, Merge]:
    """Build a merge per table from `key_mappings`, the net `old_id`/`new_id` pairs per id column."""

    def build_merge(table: Table) -> tuple[str, Merge]:
        df = apply_key_mapping(
            db[table.name].withColumn("_key", col(table.key)), key_mappings
        )
        df = pin_as_table(df.filter(IS_REKEYED))
        return table.name, Merge(df.select(col("_key").alias(table.key)), df)

    return dict(map_concurrently(db.spark, build_merge, tables))


def apply_key_mapping(
    df: DataFrame, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap the id columns of `df` and add `IS_REKEYED` to flag rows where any id changed."""
    df = df.withColumn(IS_REKEYED, lit(False))
    for column in (name for name in df.columns if name in key_mappings):
        updated_columns = {
            column: coalesce("new_id", column),
            IS_REKEYED: col(IS_REKEYED) | isnotnull("new_id"),
        }
        df = df.join(key_mappings[column], col(column) == col("old_id"), "left")
        df = df.withColumns(updated_columns).drop("old_id", "new_id")
    return df


def _changed_cells(
    db: Database, tables: Sequence[Table], key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    def unpivot_ids(table: Table) -> DataFrame:
        columns = [name for name in table.columns if name in key_mappings]
        return db[table.name].unpivot(
            row_identifier_columns(table), columns, "column_name", "old_id"
        )

    moves = union_by_name(
        mapping.withColumn("column_name", lit(column))
        for column, mapping in key_mappings.items()
    )
    changed = union_by_name(map(unpivot_ids, tables)).join(
        moves, ["column_name", "old_id"]
    )
    return changed.select("table_name", "row_key", "column_name", "old_id", "new_id")


def _qualified_key(id_column: str) -> Column:
    return concat("table_name", lit("="), col(id_column).cast("string"))


def _validate_key_changes(
    db: Database, moves: DataFrame, order_column: str, tables: Sequence[Table]
) -> DataFrame:
    existing_keys = union_by_name(
        db[t.name].select(lit(t.name).alias("table_name"), col(t.key).alias("id"))
        for t in tables
    )
    df = with_match(
        moves, "_old_stored", existing_keys, col("table_name"), col("old_id")
    )
    df = materialise(
        with_match(df, "_new_stored", existing_keys, col("table_name"), col("new_id"))
    )
    preconditions = [
        key_condition(_qualified_key("old_id"), col("_old_stored")),
        key_condition(_qualified_key("new_id"), ~col("_new_stored")),
    ]
    resolved = resolve_conflicts(
        df.filter(col("old_id") != col("new_id")), order_column, preconditions
    )
    return add_reject_reason(
        df.join(resolved.select(order_column, BLOCKED_BY), order_column, "left"),
        (
            isnull("old_id") | (col(BLOCKED_BY) == _qualified_key("old_id")),
            UNKNOWN_OLD_KEY,
        ),
        (isnull("new_id"), MISSING_NEW_KEY),
        (isnotnull(BLOCKED_BY) | (col("old_id") == col("new_id")), TAKEN_NEW_KEY),
    ).select(*moves.columns, REJECT_REASON)


def _net_key_changes(accepted: DataFrame, order_column: str) -> DataFrame:
    """Map each original id to its final id, as `table_name`, `old_id` and `new_id`.

    An id's chain starts with the first change from that id. Each change links to the next change
    from its `new_id`, and the last change in the chain gives the final id.
    """
    moves = accepted.select(
        "table_name", "old_id", "new_id", col(order_column).alias("move")
    )
    partition_columns = ["table_name", "id"]
    key_events = moves.withColumn("id", explode(array("old_id", "new_id")))
    # An id is alternately assigned and released, so each release follows its matching assignment.
    key_events = with_running_aggregates(
        key_events,
        partition_columns,
        ["move"],
        {"arrival": last_before(col("move"))},
        find_skewed_groups(key_events.select(partition_columns)),
    )
    edges = key_events.filter("id = old_id and arrival is not null").select(
        "arrival", "move"
    )
    chains = connected_components(edges).withColumnRenamed("node", "move")
    moves = moves.join(chains, "move", "left").withColumn(
        "chain", coalesce("component", "move")
    )
    chain_ends = aggregate_per_key(
        moves, ["chain"], max_by("new_id", "move").alias("new_id")
    )
    chain_starts = moves.groupBy("table_name", "old_id").agg(
        min_by("chain", "move").alias("chain")
    )
    return (
        chain_starts.join(chain_ends, "chain").filter("old_id != new_id").drop("chain")
    )
