"""Loader for the equivalent DuckDB queries in `sql/`, used to verify results independently."""

from __future__ import annotations

from pathlib import Path


def load_sql_equivalents() -> dict[str, str]:
    """Load the SQL equivalents, keyed by query name. They reference tables and feeds by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
