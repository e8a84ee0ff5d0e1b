"""Streaming job that consumes the transaction log and releases only committed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from wardbook.operators.joins import pruned_semi_join, union_by_name, anti_join
from wardbook.operators.merge import Merge
from wardbook.schema import CHANGE_LOG
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.sources.snapshots import Append, CreateEmpty, Snapshot, Write
from wardbook.streaming.runner import maintain_tables
from wardbook.writes.transactions import (
    CHANGE_COLUMNS,
    is_committed_change,
    trace_transactions,
    transaction_summary,
)

HELD_LOG = "held_log"
TRANSACTIONS = "transactions"
RELEASED = "released_changes"


def release_committed_changes(
    log: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `released_changes` and the per-transaction state and counts in `transactions`.

    A late savepoint or rollback can change the outcome of a seemingly finished transaction, so log
    rows are retained in `held_log` and each batch recomputes the transactions it affects. A table
    is used instead of per-key state because one transaction may be far too large for a single task.
    Each batch reads only the files and pages of `held_log` within its range of transaction ids.
    """

    def on_batch(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Write]:
        txn_ids_df = pin_as_table(batch_df.select("txn_id").distinct())
        history_df = pruned_semi_join(snapshot.read(HELD_LOG), txn_ids_df)
        traced_df = materialise(trace_transactions(history_df.unionByName(batch_df)))
        committed_df = traced_df.filter(is_committed_change()).select(CHANGE_COLUMNS)
        released_df = pruned_semi_join(snapshot.read(RELEASED), txn_ids_df).select(
            "change_id", "commit_id"
        )
        retracted_df = anti_join(released_df, committed_df.select("change_id"))
        updates_df = pin_as_table(
            union_by_name([anti_join(committed_df, released_df), retracted_df])
        )
        new_entries_df = anti_join(
            batch_df, history_df.select("change_id")
        ).dropDuplicates(["change_id"])
        return {
            HELD_LOG: Append(new_entries_df.sortWithinPartitions("txn_id")),
            TRANSACTIONS: Merge.of(
                pin_as_table(transaction_summary(traced_df)), "txn_id"
            ),
            RELEASED: Merge.of(updates_df, "change_id", removed=isnull("txn_id")),
        }

    initial_writes = {
        HELD_LOG: CreateEmpty(CHANGE_LOG.ddl),
        TRANSACTIONS: CreateEmpty(
            "txn_id bigint, state string, end_change_id bigint, "
            "changes_logged bigint, changes_undone bigint, changes_released bigint"
        ),
        RELEASED: CreateEmpty(
            "change_id bigint, txn_id bigint, commit_id bigint, op string, table_name string, "
            "patient_id bigint, doctor_id bigint, appointment_id bigint, payload string"
        ),
    }
    return maintain_tables(
        log.filter(isnotnull("txn_id")),
        target,
        RELEASED,
        on_batch,
        initial_writes,
        every,
    )
