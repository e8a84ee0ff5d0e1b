"""End-to-end, file-based jobs that load a database, apply feeds to it and publish results.

Every plan is safe to rerun after an interruption at any point.
"""
