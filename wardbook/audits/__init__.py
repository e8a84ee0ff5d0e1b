"""Read-only data quality audits that find rule violations in stored tables and incoming deliveries.

`queries` exposes each audit as a function over a plain data folder. `sql/` contains the equivalent
DuckDB queries, which the tests use as a reference.
"""
