"""Models trained on the stored tables.

Training data is reduced in Spark before any iterative fitting. A fitted model is a small table
that can be read and reviewed; it is saved to a directory, and scoring uses the saved copy.
"""
