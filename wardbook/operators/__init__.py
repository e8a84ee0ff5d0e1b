"""Domain-independent DataFrame operators.

Each operator returns exact results and keeps task sizes bounded, even with heavily skewed keys.
"""
