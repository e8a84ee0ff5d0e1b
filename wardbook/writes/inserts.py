"""Insert rows directly from a JSON Lines delivery or a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from wardbook import rules
from wardbook.functions.documents import BODY, with_parsed_json
from wardbook.functions.generated import with_generated_columns
from wardbook.functions.text import loose
from wardbook.functions.values import comparison_key
from wardbook.operators.joins import union_by_name
from wardbook.operators.merge import Merge, compute_upserts
from wardbook.operators.ranking import next_id, number_rows
from wardbook.schema import BILLING, BUSINESS_TABLES, CATALOG, DELIVERY, TABLES, Table
from wardbook.session import map_concurrently
from wardbook.sources.database import (
    ASSIGNED_ID,
    REJECT_REASON,
    Changes,
    Database,
    accepted,
)
from wardbook.sources.delivery import (
    PAYLOAD,
    has_malformed_payload,
    get_lines_for_tables,
    offered_text,
)
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.screening import (
    INVALID,
    STORED,
    check_foreign_keys,
    check_unique,
    check_values,
    add_reject_reason,
    require_match,
    stored,
    with_stored_row,
)


def insert_lines(
    db: Database, delivery: DataFrame, table: str, as_of: dt.date
) -> Changes:
    """Insert a delivery's lines for one business table. Outcomes hold parsed rows in `stored`."""
    table_def = TABLES[table]
    lines, string_columns = _parse_delivery(delivery, table_def)
    return _validate_and_insert(
        db, table_def, lines, string_columns, DELIVERY.order, as_of
    )


def append_rows(
    db: Database, table: str, df: DataFrame, order_column: str, as_of: dt.date
) -> Changes:
    """Insert the rows of `df` ordered by `order_column`, which must be unique.

    Columns may be typed or strings. A missing column gets its default, or null if it has none.
    Bill ids are generated unless `df` has a `bill_id` column.
    """
    table_def = TABLES[table]
    if table_def.key in df.columns:
        key_field, *other_fields = table_def.fields
        table_def = replace(
            table_def, fields=(replace(key_field, assigned=False), *other_fields)
        )
    defaults = {
        f.name: lit(f.default) for f in table_def.supplied if f.name not in df.columns
    }
    df = df.withColumns(
        {name: value.cast("string") for name, value in defaults.items()}
    )
    string_columns = {
        field.name: col(field.name).cast("string") for field in table_def.supplied
    }
    return _validate_and_insert(db, table_def, df, string_columns, order_column, as_of)


def insert_in_dependency_order(
    db: Database,
    tables: Iterable[Table],
    insert_fn: Callable[[Database, Table], Changes],
) -> dict[str, Changes]:
    """Run `insert_fn` for each table against a database that includes its parents' new rows.

    Independent tables are processed concurrently.
    """
    pending = {table.name: table for table in tables}
    loaded = {}
    while pending:
        ready = [t for t in pending.values() if pending.keys().isdisjoint(t.parents)]
        for table, changes in zip(
            ready, map_concurrently(db.spark, partial(insert_fn, db), ready)
        ):
            loaded[table.name], db = changes, db.apply(changes)
            del pending[table.name]
    return loaded


def load_delivery(
    db: Database,
    delivery: DataFrame,
    as_of: dt.date,
    tables: Sequence[Table] = BUSINESS_TABLES,
) -> Changes:
    """Insert a delivery into several tables in dependency order.

    A line may reference a row from any other line, and is rejected if that line was rejected. The
    delivery is partitioned by table first to avoid a full scan per table.
    """
    filtered = delivery.filter(col("table_name").isin([table.name for table in tables]))
    lines = pin_as_table(filtered, split_by="table_name")
    loaded = insert_in_dependency_order(
        db,
        tables,
        lambda current_db, table: insert_lines(current_db, lines, table.name, as_of),
    )
    return Changes(
        union_by_name(changes.outcomes.drop(STORED) for changes in loaded.values()),
        inserted={name: changes.inserted[name] for name, changes in loaded.items()},
    )


def upsert_catalog(db: Database, delivery: DataFrame) -> Changes:
    """Upsert a delivery's collection descriptions; existing catalog names keep their spelling.

    `details` holds the upserted entries, with the `last_request` applied to each.
    """
    lines, string_columns = _parse_delivery(delivery, CATALOG)
    validated = with_parsed_json(
        with_stored_row(lines, CATALOG, string_columns), "document", BODY
    )
    validated = add_reject_reason(
        validated, (col(INVALID) | isnull(BODY), rules.INVALID_VALUE)
    )
    outcomes = materialise(validated.drop(PAYLOAD, BODY, INVALID))
    entries = accepted(outcomes).select(DELIVERY.order, f"{STORED}.*")
    catalog = db[CATALOG.name]
    upserts = compute_upserts(
        catalog, entries, loose(CATALOG.key), DELIVERY.order, [CATALOG.key]
    )
    upserts = pin_as_table(upserts)
    merge = Merge.of(upserts, CATALOG.key)
    return Changes(outcomes, merged={CATALOG.name: merge}, details=upserts)


def apply_delivery(db: Database, delivery: DataFrame, as_of: dt.date) -> Changes:
    """Run `upsert_catalog` and `load_delivery` and combine the results into one `Changes`."""
    catalog_changes = upsert_catalog(db, delivery)
    table_changes = load_delivery(db, delivery, as_of)
    outcomes = union_by_name(
        [catalog_changes.outcomes.drop(STORED), table_changes.outcomes]
    )
    return Changes(
        outcomes, inserted=table_changes.inserted, merged=catalog_changes.merged
    )


def _parse_delivery(
    delivery: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, Column]]:
    lines = add_reject_reason(
        get_lines_for_tables(delivery, [table]),
        (has_malformed_payload(), rules.MALFORMED),
    )
    return lines, {field.name: offered_text(table, field) for field in table.supplied}


def _validate_and_insert(
    db: Database,
    table: Table,
    df: DataFrame,
    string_columns: Mapping[str, Column],
    order_column: str,
    as_of: dt.date,
) -> Changes:
    df = check_values(df, table, string_columns, as_of, is_new=True).drop(PAYLOAD)
    foreign_keys = table.foreign_keys
    if table.name == BILLING.name:
        df = require_match(
            df, rules.get_billable_keys(db["appointments"]), rules.UNBILLABLE
        )
        foreign_keys = [table["patient_id"]]
    df = check_foreign_keys(df, db, table, foreign_keys)
    unique_keys = {
        f.name: comparison_key(f, stored(f.name)) for f in table.unique_fields
    }
    df = check_unique(df, db, table, unique_keys, order_column)

    if table[table.key].assigned:
        start_id = next_id(db[table.name], table.key)
        outcomes = number_rows(
            df, ASSIGNED_ID, order_column, isnull(REJECT_REASON), start_id
        )
        new_rows = accepted(outcomes).select(
            col(ASSIGNED_ID).alias(table.key), f"{STORED}.*"
        )
    else:
        outcomes = materialise(df)
        new_rows = accepted(outcomes).select(f"{STORED}.*")
    return Changes(
        outcomes, inserted={table.name: with_generated_columns(new_rows, table.name)}
    )
