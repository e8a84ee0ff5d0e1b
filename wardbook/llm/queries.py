"""Queries that run each operator on a full table in a plain folder, with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from wardbook.llm import packing
from wardbook.llm.cross_polytope import find_nearest_neighbours
from wardbook.llm.jaccard_join import assign_similarity_classes
from wardbook.llm.license_notices import UNKNOWN
from wardbook.llm.license_scan import LicenseModel, scan_licenses
from wardbook.llm.mixing import Source, plan_mix
from wardbook.llm.mtree import MTree, quantise_vectors
from wardbook.llm.quality import QualityModel, grade_documents
from wardbook.llm.secret_samples import generate_labelled_samples
from wardbook.llm.secret_scan import RANDOM_KIND, RULES, RandomnessModel, scan_secrets
from wardbook.llm.token_counts import count_tokens
from wardbook.llm.vocabulary import tokenizer_path
from wardbook.session import configure_session
from wardbook.sources.tables import table_path

JUNK, TOXIC, CLEAN = 0, 1, 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY, QUANTISATION = 100, 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return configure_session(spark).read.parquet(table_path(data_dir, table))


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to a grade: junk, well written but toxic, or clean."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the `labels` and `documents` tables in `data_dir`."""
    ratings = labels_to_ratings(read(spark, data_dir, "labels"))
    return QualityModel.fit(read(spark, data_dir, "documents"), ratings)


def repeating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to `sources` in order, cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return assign_similarity_classes(read(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be clean."""
    docs = read(spark, data_dir, "documents")
    return grade_documents(docs, train_quality_model(spark, data_dir), min_grade=CLEAN)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first confirmed licence (or `unknown`) and confirmed notice spans."""
    scanned = scan_licenses(
        read(spark, data_dir, "documents"), LicenseModel.standard(spark)
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    first_notice = get(confirmed, 0)
    return scanned.select(
        "doc_id",
        coalesce(first_notice["family"], lit(UNKNOWN)).alias("license"),
        first_notice["probability"].alias("probability"),
        first_notice["resemblance"].alias("resemblance"),
        size(confirmed).cast("long").alias("n_confirmed"),
        (size("notices") - size(confirmed)).cast("long").alias("n_unconfirmed"),
        _format_spans(confirmed, "family").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs)), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    rule_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(_format_spans(rule_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read(spark, data_dir, "documents")
    allocations = plan_mix(docs, repeating_weights, whole_documents=False).ledger()
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "n_draws",
        "first_shard",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of every hundredth vector by Euclidean distance."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, _select_query_vectors(vectors)).rows


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise all vectors and find the top ten inner products for every hundredth vector."""
    vectors = quantise_vectors(read(spark, data_dir, "embeddings"), QUANTISATION)
    return MTree.build(vectors).top_k(_select_query_vectors(vectors))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return build_packing_manifest(read(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of `docs`, with a checksum replacing each chunk's token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(checksummed, SEQUENCE_TOKENS)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_EVERY == 0)


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(formatted, ",")
