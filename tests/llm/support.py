"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = """
    an ber cha del en for gui hal in jo ka lem mon ner os pra qui ret sol tur ul ven
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 12.5%  off,   isn't it?\n\n\tWe'll see...  ",
    "Ünï cödé İstanbul ΟΔΟΣ straße ǅ é 한국어 日本語 😀👩\u200d👩\u200d👧",
    "no\xa0break em\u3000wide\x85next\x1cfile\x00nul\x01one\u200bzero",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n<|ENDOFTEXT|>",
    "x" * 3000,
]


def table(spark, rows, ddl):
    """Create a three-partition DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def make_corpus_df(spark, texts):
    """Create a DataFrame of `doc_id` and `text`, with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(rows, *column_names):
    """Add string columns with the given names to test for column name collisions."""
    return rows.selectExpr("*", *(f"'clash' as `{name}`" for name in column_names))


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate random sentences totalling `count` words."""
    tokens = words(rng, count)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def make_vectors_df(spark, vectors):
    """Create a DataFrame of `vec_id` and `embedding`, with sequential ids starting at 0."""
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return table(spark, rows, "vec_id long, embedding array<double>")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_no_python_udfs(df):
    """Assert that the physical plan contains no Python, pandas or Arrow UDF nodes."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))
