"""Predefined corpus jobs, each applying one operator to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.llm import warc
from understory.llm.documents import text_or_empty
from understory.llm.frames import checkpoint_and_cleanup
from understory.llm.line_dedup import remove_repeated_lines
from understory.llm.near_dedup import near_duplicate_classes
from understory.llm.neighbors import ForestIndex
from understory.llm.packing import TOKEN_ID_DTYPE, SequenceLimits, pack_examples
from understory.llm.perspectives import rotate_perspectives
from understory.llm.quality import QualityModel, QualitySettings, train_quality_model
from understory.llm.sentence_pieces import PieceCodec
from understory.llm.substring_dedup import remove_repeated_bytes
from understory.llm.syncmers import Syncmers
from understory.llm.tables import read_corpus, get_tokenizer_path
from understory.workspace import resolve_output_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SEQUENCE_LIMITS = SequenceLimits(
    tokens=1_024, segments=64, loss_tokens=1_024, fill_gaps_from=8
)
# The length bucket is the only metadata feature: language and source must not bias the score.
QUALITY_SETTINGS = QualitySettings(metadata=("floor(log2(nvl(length(text), 0) + 1))",))
HOLDOUT_PREDICATE = "(crc32(string(doc_id)) % 3 = 1) IS TRUE"


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using the closed syncmers of its full text."""
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", Syncmers().fingerprint("text").alias("fingerprint"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth embedding."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings and report the removals per document."""
    deduped = remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-level edit similarity threshold of 0.8."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier on ``docs``, excluding the labels in the holdout set."""
    train_labels = read_corpus(spark, data_dir, "labels").where(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return train_quality_model(docs, train_labels, QUALITY_SETTINGS)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the ids are ``held_out`` to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = fit_quality_classifier(spark, docs, data_dir).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training example per speaker, with its loss mask."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record metadata."""
    index = warc.write_archive(
        read_corpus(spark, data_dir, "pages"), resolve_output_dir(spark, output)
    )
    records = warc.read_warc_records(index).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    metadata = checkpoint_and_cleanup(records.drop("url", "date", "payload"))
    return warc.with_original_response(metadata, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the location of each segment."""
    docs = read_corpus(spark, data_dir, "documents")
    sequences = pack_examples(
        docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizers), SEQUENCE_LIMITS
    )
    id_bytes = TOKEN_ID_DTYPE.itemsize
    checksum = f"crc32(substring(ids, {id_bytes} * offset + 1, {id_bytes} * length)) AS ids_crc32"
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def dedup_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines across the corpus, keeping the first occurrence."""
    deduped = remove_repeated_lines(
        read_corpus(spark, data_dir, "documents"), min_lines=1
    )
    return deduped.selectExpr(
        "doc_id",
        "kept_text AS text",
        "n_lines",
        "n_removed_lines",
        "removed_runs",
        "repeated_runs",
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids round-trip to its text."""
    codec = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_FILE, tokenizers))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return codec.encode(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        (codec.decode("ids") == text_or_empty()).alias("round_trip"),
        "ids",
    )
