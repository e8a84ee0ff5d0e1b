"""Structured Streaming jobs that incrementally update tables from the feeds.

Rows may be duplicated or arrive days late, and late data must not be dropped, so no job sets a
watermark. Each job uses order-independent aggregations (sum, earliest, latest), so its results do
not depend on arrival order, batch boundaries or restarts.
"""
