"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents``
schema, keep ``n_chars`` up to date, and drop any document whose content they remove entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.llm.jobs import BYTE_BPE_FILE, SEQUENCE_LIMITS, fit_quality_classifier
from understory.llm.line_dedup import without_repeated_lines
from understory.llm.near_dedup import drop_near_duplicates
from understory.llm.packing import pack_examples
from understory.llm.substring_dedup import without_repeated_bytes
from understory.llm.tables import read_corpus, get_tokenizer_path
from understory.sources.folders import write_and_read_back
from understory.workspace import resolve_output_dir

MIN_REPEATED_LINES = 1
# Short enough to catch any typical 50-word passage, but long enough to avoid chance matches.
MIN_REPEATED_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence."""
    return _recompute_char_counts(without_repeated_lines(docs, MIN_REPEATED_LINES))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long substrings, keeping the first occurrence."""
    return _recompute_char_counts(without_repeated_bytes(docs, MIN_REPEATED_BYTES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with its token IDs and pieces."""
    return pack_examples(docs, get_tokenizer_path(BYTE_BPE_FILE), SEQUENCE_LIMITS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output`` as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = resolve_output_dir(spark, output)
    for name, stage in STAGES:
        docs = write_and_read_back(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )
