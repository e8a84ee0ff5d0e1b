"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns documents with the same schema as its input.

The first stage drops null and empty texts. Long texts are never truncated. A null id, language or
source is treated as a regular value, except that rows with a null id are never deduplicated.
Identical rows are kept or dropped together. Extra columns pass through regardless of their names,
and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardbook.llm import queries
from wardbook.llm.jaccard_join import drop_near_duplicates
from wardbook.llm.mixing import plan_mix
from wardbook.llm.quality import select_documents
from wardbook.llm.secret_samples import generate_labelled_samples
from wardbook.llm.secret_scan import RandomnessModel, redact_secrets
from wardbook.sources.scratch import pin_as_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on `labels` in `sf_dir`."""
    return select_documents(
        docs, queries.train_quality_model(spark, sf_dir), min_grade=queries.CLEAN
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute `n_chars`."""
    redacted_df = redact_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, repeating a document each time it is sampled."""
    return plan_mix(docs, queries.repeating_weights).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_clean),
    ("jaccard_join", keep_one_per_class),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_table(stage(spark, docs, sf_dir))
    return docs
