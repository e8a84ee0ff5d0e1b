"""Read-only reports. Each takes a `Database` and returns a DataFrame.

Referential integrity is not guaranteed, so every report documents how it handles orphaned rows.
`queries` runs each report on a plain data directory, and `sql/` holds DuckDB SQL versions of the
exact (non-approximate) reports, which the tests use as reference implementations.
"""
