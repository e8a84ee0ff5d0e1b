"""Test data and row-by-row Python reference implementations of the jobs."""
