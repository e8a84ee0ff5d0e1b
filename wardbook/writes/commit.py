"""Commit a writer's changes to a database directory, atomically and exactly once per request.

In addition to the nine tables, the directory has two audit tables per feed. `<feed>_journal`
records the id of every processed request, so a restart or an overlapping delivery cannot apply one
twice. `<feed>_quarantine` holds the full rejected requests with their `reject_reason`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbook.operators.joins import key_range_predicate, union_by_name, anti_join
from wardbook.operators.merge import Merge
from wardbook.schema import Feed
from wardbook.sources.database import (
    ASSIGNED_ID,
    REJECT_REASON,
    WRITTEN_KEY,
    Changes,
    Database,
    filter_rejected,
)
from wardbook.sources.snapshots import Append, Replace, Snapshot, Write

Writer = Callable[[Database, DataFrame], Changes]


def journal_name(feed: Feed) -> str:
    """Return the name of the table that records a feed's processed requests."""
    return f"{feed.name}_journal"


def quarantine_name(feed: Feed) -> str:
    """Return the name of the table that holds a feed's rejected requests."""
    return f"{feed.name}_quarantine"


def read_journal(snapshot: Snapshot, feed: Feed) -> DataFrame | None:
    """Read the feed's journal, or return `None` if no requests have been processed yet."""
    return snapshot.read(journal_name(feed)) if journal_name(feed) in snapshot else None


def filter_unprocessed(
    snapshot: Snapshot, feed: Feed, requests: DataFrame
) -> DataFrame:
    """Return the requests that are not yet in the feed's journal."""
    if (journal := read_journal(snapshot, feed)) is None:
        return requests
    return anti_join(
        requests,
        journal.select(feed.order).filter(
            key_range_predicate(requests.select(feed.order))
        ),
    )


def build_audit_writes(feed: Feed, outcomes: DataFrame) -> dict[str, Write]:
    """Build the journal and quarantine appends for `outcomes`."""
    optional_columns = (
        (col(name) if name in outcomes.columns else lit(None).cast(data_type)).alias(
            name
        )
        for name, data_type in ((ASSIGNED_ID, "long"), (WRITTEN_KEY, "string"))
    )
    journal_entries = outcomes.select(feed.order, REJECT_REASON, *optional_columns)
    rejected = filter_rejected(outcomes).select(*feed.schema.names, REJECT_REASON)
    return {
        journal_name(feed): Append(journal_entries),
        quarantine_name(feed): Append(rejected),
    }


def commit(
    snapshot: Snapshot,
    changes: Changes,
    extra_writes: Mapping[str, Write] | None = None,
) -> Snapshot:
    """Commit `changes` and any `extra_writes` as the next snapshot after `snapshot`.

    Inserts only append files, and other changes rewrite only the files that contain a changed row.
    The exception is a collection that gains its generated columns, which is fully rewritten once.
    """
    db = Database.from_snapshot(snapshot)

    def build_write(name: str) -> Write:
        if (
            db.gains_columns(name, changes)
            and not union_by_name(changes.new_rows(name)).isEmpty()
        ):
            return Replace(db.apply(changes)[name])
        if name not in changes.merged:
            return Append(changes.inserted[name])
        new_rows = [df.select(db[name].columns) for df in changes.new_rows(name)]
        return Merge(
            changes.merged[name].keys, union_by_name(new_rows) if new_rows else None
        )

    writes = {
        name: build_write(name) for name in {**changes.inserted, **changes.merged}
    }
    staged = snapshot.write({**writes, **(extra_writes or {})})
    if changes.verify:
        changes.verify(Database.from_snapshot(snapshot.preview(staged)))
    return snapshot.publish(staged)


def run_and_commit(
    spark: SparkSession, database: str, writer: Callable[[Database], Changes]
) -> Changes:
    """Run `writer` on the latest snapshot in the `database` directory and commit its changes."""
    snapshot = Snapshot.latest(spark, database)
    changes = writer(Database.from_snapshot(snapshot))
    commit(snapshot, changes)
    return changes


def apply_feed(
    database: str, feed: Feed, requests: DataFrame, writer: Writer
) -> Changes:
    """Run `writer` on the unprocessed requests and commit the result to the `database` directory.

    The tables, journal and quarantine are updated atomically. The returned outcomes cover only
    this run's requests. Nothing is written if no requests are processed and no rows change.
    """
    snapshot = Snapshot.latest(requests.sparkSession, database)
    changes = writer(
        Database.from_snapshot(snapshot), filter_unprocessed(snapshot, feed, requests)
    )
    commit(snapshot, changes, build_audit_writes(feed, changes.outcomes))
    return changes
