"""Helpers for running Python code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.llm.expressions import text_or_empty

TextReader = Callable[[str], Iterable[tuple]]
BatchReader = Callable[[pa.Array], Iterable[Iterable[tuple]]]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_SIZE = 2048
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 500_000, 64


class BoundedCache(dict):
    """A cache that computes missing values and clears itself when full. Long keys are not cached."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str | bytes) -> Any:
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_KEY_LENGTH:
            self[key] = value
        return value


def map_texts(
    docs: DataFrame,
    reader_factory: Callable[[], TextReader],
    output_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Flat-map each `text` to rows of `passthrough_cols` followed by the `output_ddl` columns.

    `reader_factory` is called once per task and returns the function applied to each text. Null
    texts are treated as empty strings. No shuffle is required.
    """

    def make_batch_reader() -> BatchReader:
        reader = reader_factory()
        return lambda texts: (reader(text.as_py()) for text in texts)

    return map_text_batches(docs, make_batch_reader, output_ddl, passthrough_cols)


def map_text_batches(
    docs: DataFrame,
    reader_factory: Callable[[], BatchReader],
    output_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like `map_texts`, but the reader takes a batch of texts and returns the rows for each."""
    conf = docs.sparkSession.conf
    conf.set(_MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, "8m"))
    input_df = docs.select(
        *(docs[f"`{name}`"] for name in passthrough_cols), text_or_empty()
    )
    num_passthrough = len(passthrough_cols)
    schema = StructType(
        [*input_df.schema.fields[:num_passthrough], *StructType.fromDDL(output_ddl)]
    )
    names = schema.names
    types = to_arrow_schema(schema[num_passthrough:]).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = reader_factory()
        for batch in batches:
            for offset in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
                *passthrough, texts = batch.slice(offset, _TEXT_BATCH_SIZE).columns
                rows = [
                    (i, *row)
                    for i, text_rows in enumerate(reader(texts))
                    for row in text_rows
                ]
                if rows:
                    input_indices, *outputs = map(
                        pa.array, zip(*rows), [pa.int32(), *types]
                    )
                    yield pa.record_batch(
                        [c.take(input_indices) for c in passthrough] + outputs,
                        names=names,
                    )

    return input_df.toDF(*(f"_{i}" for i in range(num_passthrough + 1))).mapInArrow(
        process_partition, schema
    )
