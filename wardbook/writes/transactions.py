"""Resolve a transaction log to the changes that were committed and not rolled back.

A transaction ends at its first commit or rollback. `savepoint` creates a savepoint, replacing any
with the same name. `rollback_to` undoes all changes since its savepoint, keeps that savepoint and
invalidates later ones; it is a no-op if the savepoint is unknown or was invalidated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from wardbook.functions.documents import json_scalar, with_parsed_json
from wardbook.functions.values import stored_value
from wardbook.operators.joins import aggregate_per_key, union_by_name
from wardbook.operators.merge import Merge, latest_per_key
from wardbook.operators.ordered import (
    SkewedGroups,
    count_before,
    find_skewed_groups,
    last_before,
    min_before,
    with_running_aggregates,
)
from wardbook.schema import APPOINTMENTS, CHANGE_LOG
from wardbook.sources.database import Changes, Database
from wardbook.sources.delivery import PAYLOAD
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.sources.tables import get_distinct_requests
from wardbook.writes.screening import add_reject_reason

CHANGE_COLUMNS = [
    "change_id",
    "txn_id",
    "commit_id",
    "op",
    "table_name",
    "patient_id",
    "doctor_id",
    "appointment_id",
    "payload",
]

# Maximum number of a transaction's partial rollbacks collected into one array.
_BLOCK_SIZE = 512


def trace_transactions(log: DataFrame, block_size: int = _BLOCK_SIZE) -> DataFrame:
    """Return each transaction's deduplicated log rows up to its end, with three status columns.

    `end_id` identifies the commit or rollback and is null while the transaction is open. `commit_id`
    is the same but set only for a commit. `undone` flags rows reverted by a `rollback_to`.
    """
    txn_rows = materialise(get_distinct_requests(log, CHANGE_LOG, isnotnull("txn_id")))
    change_id, op = col("change_id"), col("op")
    end_id = F.min(change_id)
    commit_id = F.min(when(op == "commit", change_id))
    txn_ends = aggregate_per_key(
        txn_rows.filter(op.isin("commit", "rollback")),
        ["txn_id"],
        end_id.alias("end_id"),
        when(commit_id == end_id, commit_id).alias("commit_id"),
    )
    skewed_groups = find_skewed_groups(txn_rows.select("txn_id"))
    txn_rows = txn_rows.join(txn_ends, "txn_id", "left").filter(
        "end_id is null or change_id <= end_id"
    )

    spans = _rolled_back_spans(_partial_rollbacks(txn_rows, skewed_groups, block_size))
    span_ends = spans.select("txn_id", col("end").alias("change_id"), "start")
    # Scan in reverse order: a row is undone if any span that ends after it starts before it.
    scanned = with_running_aggregates(
        union_by_name([txn_rows, span_ends]),
        ["txn_id"],
        [change_id.desc()],
        {"reach": min_before(col("start"))},
        skewed_groups,
    )
    is_undone = (col("reach") < change_id).eqNullSafe(True).alias("undone")
    return scanned.filter(isnull("start")).select(*txn_rows.columns, is_undone)


def _partial_rollbacks(
    txn_rows: DataFrame, skewed_groups: SkewedGroups | None, block_size: int
) -> DataFrame:
    """Return each `rollback_to` as a span from its latest savepoint, with start and end blocks."""
    is_rollback = col("op") == "rollback_to"
    events = txn_rows.filter(
        (is_rollback | (col("op") == "savepoint")) & isnotnull("savepoint_name")
    )
    events = events.select("txn_id", "change_id", "op", "savepoint_name")
    events = with_running_aggregates(
        events,
        ["txn_id"],
        ["change_id"],
        {"rank": count_before(is_rollback)},
        skewed_groups,
    )
    events = events.withColumn("block", floor(col("rank") / block_size))
    last_savepoint = {
        "savepoint": last_before(when(~is_rollback, struct("change_id", "block")))
    }
    events = with_running_aggregates(
        events,
        ["txn_id", "savepoint_name"],
        ["change_id"],
        last_savepoint,
        skewed_groups,
    )
    return materialise(
        events.filter(is_rollback & isnotnull("savepoint")).select(
            "txn_id",
            col("savepoint.change_id").alias("start"),
            col("change_id").alias("end"),
            col("savepoint.block").alias("start_block"),
            "block",
        )
    )


def _is_within_spans(spans: Column, change_id: Column) -> Column:
    return exists(
        spans, lambda span: (span["start"] < change_id) & (change_id < span["end"])
    )


def _spans_by_block(rollbacks: DataFrame) -> DataFrame:
    """Merge each block's rollbacks into disjoint `spans`, skipping any to invalidated savepoints."""

    def merge_rollback(spans: Column, rollback: Column) -> Column:
        earlier_spans = F.filter(spans, lambda span: span["end"] < rollback["start"])
        merged_spans = array_append(earlier_spans, rollback)
        return when(_is_within_spans(spans, rollback["start"]), spans).otherwise(
            merged_spans
        )

    sorted_rollbacks = sort_array(collect_list(struct("end", "start")))
    empty_spans = array().cast("array<struct<end: bigint, start: bigint>>")
    spans = aggregate(sorted_rollbacks, empty_spans, merge_rollback).alias("spans")
    return rollbacks.groupBy("txn_id", "block").agg(spans)


def explode_block_ranges(savepoints: DataFrame) -> DataFrame:
    """Explode each savepoint into the aligned ranges of 2^`level` blocks it crosses after `first`.

    The ranges double in size, so a savepoint that crosses n blocks yields at most log2(n) + 1 rows.
    """
    levels = sequence(lit(0), floor(log2(col("last") + 1)).cast("int"))
    return (
        savepoints.withColumn("level", explode(levels))
        .withColumn("range", expr("shiftright(first, level) + 1"))
        .filter("range % 2 = 1 and shiftleft(range, level) <= last")
    )


def _invalidated_savepoints(savepoints: DataFrame, block_spans: DataFrame) -> DataFrame:
    """Find the earliest block from `first` to `last` in which each savepoint is invalidated.

    In blocks after the savepoint's own, any span that starts before the savepoint invalidates it.
    With a range's blocks ordered by earliest start, a running minimum gives the first such block.
    """
    own_block = savepoints.withColumnRenamed("first", "block").join(
        block_spans, ["txn_id", "block"]
    )
    in_own_block = own_block.filter(_is_within_spans(col("spans"), col("start")))

    probes = explode_block_ranges(savepoints)
    partition_columns = ["txn_id", "level", "range"]
    levels = sequence(lit(0), floor(log2(col("block") + 1)).cast("int"))
    earliest_starts = (
        block_spans.select("txn_id", "block", array_min("spans.start").alias("start"))
        .withColumn("level", explode(levels))
        .withColumn("range", expr("shiftright(block, level)"))
    )
    scanned = with_running_aggregates(
        union_by_name([probes, earliest_starts]),
        partition_columns,
        ["start", isnotnull("block")],
        {"earliest": min_before(col("block"))},
        find_skewed_groups(probes.select(partition_columns)),
    )
    in_later_block = scanned.filter("earliest <= last").withColumn(
        "block", col("earliest")
    )
    invalidations = union_by_name(
        df.select("txn_id", "start", "block") for df in (in_own_block, in_later_block)
    )
    return aggregate_per_key(
        invalidations, ["txn_id", "start"], F.min("block").alias("dropped_in")
    )


def _rolled_back_spans(rollbacks: DataFrame) -> DataFrame:
    """Return the spans (`txn_id`, `start`, `end`) of the rollbacks that took effect.

    Blocks are aggregated independently, initially assuming that savepoints from earlier blocks are
    still valid. Invalidated savepoints are then fed back until the result reaches a fixed point.
    Each iteration finalises at least one more block of every transaction.
    """
    block_spans = _spans_by_block(rollbacks)
    cross_block_rollbacks = rollbacks.filter("start_block < block")
    if not cross_block_rollbacks.isEmpty():
        block_bounds = (
            F.min("start_block").alias("first"),
            (F.max("block") - 1).alias("last"),
        )
        savepoints = pin_as_table(
            cross_block_rollbacks.groupBy("txn_id", "start").agg(*block_bounds)
        )
        previous = None
        while True:
            block_spans = pin_as_table(block_spans)
            invalidated = pin_as_table(_invalidated_savepoints(savepoints, block_spans))
            combined = (
                invalidated if previous is None else invalidated.unionByName(previous)
            )
            if combined.groupBy(combined.columns).count().filter("count = 1").isEmpty():
                break
            previous = invalidated
            joined = rollbacks.join(invalidated, ["txn_id", "start"], "left")
            block_spans = _spans_by_block(
                joined.filter("dropped_in is null or block <= dropped_in")
            )
    return block_spans.select("txn_id", inline("spans"))


def is_data_change() -> Column:
    """Return whether a log row is a data change rather than a transaction control statement."""
    return col("op").isin("insert", "update")


def is_committed_change() -> Column:
    """Return whether a traced row is a data change that was committed and not rolled back."""
    return is_data_change() & isnotnull("commit_id") & ~col("undone")


def resolve_transactions(log: DataFrame) -> DataFrame:
    """Return the committed changes, each with its transaction's `commit_id`."""
    return trace_transactions(log).filter(is_committed_change()).select(CHANGE_COLUMNS)


def transaction_summary(traced: DataFrame) -> DataFrame:
    """Return each transaction's state and its counts of logged, undone and committed changes."""
    end_id = F.max("end_id")
    commit_id = F.max("commit_id")
    state = when(commit_id.isNotNull(), "committed").when(
        end_id.isNotNull(), "rolled back"
    )
    return traced.groupBy("txn_id").agg(
        state.otherwise("open").alias("state"),
        end_id.alias("end_change_id"),
        count_if(is_data_change()).alias("changes_logged"),
        count_if(is_data_change() & col("undone")).alias("changes_undone"),
        count_if(is_committed_change()).alias("changes_released"),
    )


def apply_transactions(db: Database, log: DataFrame) -> Changes:
    """Upsert the latest committed row for each appointment, without validation.

    This is idempotent, so a log or an extended version of it can safely be reapplied. `details`
    contains the upserted rows with their source `change_id`.
    """
    key = APPOINTMENTS.key
    committed = resolve_transactions(log)
    committed = committed.filter(
        (col("table_name") == APPOINTMENTS.name) & isnotnull(key)
    )
    latest_changes = latest_per_key(committed, [key], struct("commit_id", "change_id"))
    values = {name: json_scalar(PAYLOAD, name) for name in APPOINTMENTS.columns[3:]}
    date_field = APPOINTMENTS["appointment_date"]
    values[date_field.name] = stored_value(date_field, values[date_field.name])
    upserts = with_parsed_json(latest_changes, "payload", PAYLOAD).withColumns(values)
    upserts = pin_as_table(upserts.select(*APPOINTMENTS.columns, "change_id"))
    merges = {APPOINTMENTS.name: Merge.of(upserts, key)}
    return Changes(add_reject_reason(committed), merged=merges, details=upserts)
