"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

Two texts share an edge only if their word-level edit similarity (one minus the edit distance
divided by the longer length) meets the threshold. A class is a connected component of these edges.
A pair that meets the threshold is guaranteed to end up in the same class if its sketches agree on
``min_agreement`` samples. This holds for buckets of any size, without enumerating their pairs:

1. Texts with identical words are deduplicated.
2. Each text skips its ``min_agreement - 1`` largest buckets. The smallest bucket that a candidate
   pair shares is never among them.
3. Each bucket's texts are aligned with its shortest text, the pivot. This connects duplicate groups
   of any size.
4. For buckets that still contain multiple classes, :mod:`understory.llm.mixed_buckets` finds the
   remaining cross-class pairs to align.

A large duplicate group has one content hash, one label, and few buckets and pivots. Joins on these
keys are salted to handle the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.llm.alignment import within_edit_distance
from understory.llm.arrays import list_array
from understory.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_keyed_rows,
    select_keyed_text,
)
from understory.llm.frames import filter_duplicate_keys, checkpoint_and_cleanup
from understory.llm.mixed_buckets import find_cross_class_pairs
from understory.llm.order_minhash import (
    NearDuplicateCriteria,
    OrderMinHash,
    word_hashes,
)
from understory.operators.components import connected_components
from understory.operators.sizing import num_shuffle_partitions
from understory.operators.skew import salted_join

SKETCH_SCHEMA = "id long, tag long, content binary, n_words int, sketch array<long>"
WORDS_SCHEMA = "node long, words binary, parities binary"


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateCriteria = NearDuplicateCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    ``class_id`` is the smallest id in the class, and ``class_size`` counts rows. Case and
    whitespace are ignored, so null, empty and blank texts form one class. Ids and duplicate rows
    are handled as described in :mod:`understory.llm.documents`. Other columns are ignored.
    """
    members, classes = _compute_classes(docs, nearness)
    return salted_join(
        members, checkpoint_and_cleanup(classes.where("size > 1")), ["label"], "left"
    ).select(
        F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        F.nullif(F.coalesce("first.id", "id"), F.lit(NULL_ID_SENTINEL)).alias(
            "class_id"
        ),
        F.coalesce("size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateCriteria = NearDuplicateCriteria()
) -> DataFrame:
    """Keep the full row of the first document in each of the :func:`near_duplicate_classes`."""
    members, classes = _compute_classes(docs, nearness)
    rows = select_keyed_rows(docs)
    if not members.groupBy(*DOC_KEY).count().where("count > 1").isEmpty():
        tiebreaker = F.xxhash64(F.col("row").cast("string"))
        rows = rows.groupBy(*DOC_KEY).agg(F.min_by("row", tiebreaker).alias("row"))
    first_keys = checkpoint_and_cleanup(classes.select("first.*"))
    return rows.join(first_keys.hint("shuffle_hash"), DOC_KEY, "left_semi").select(
        "row.*"
    )


def _compute_classes(
    docs: DataFrame, nearness: NearDuplicateCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and ``label``, and each label's ``first`` key and ``size``."""
    sketches = checkpoint_and_cleanup(_compute_sketches(docs, nearness))
    first_doc = F.min_by(
        F.struct(*DOC_KEY, "n_words", "sketch"), F.struct(*DOC_KEY)
    ).alias("first")
    texts = sketches.groupBy("content").agg(first_doc)
    texts = checkpoint_and_cleanup(
        texts.selectExpr("monotonically_increasing_id() AS node", "content", "first.*")
    )

    candidates = checkpoint_and_cleanup(_with_probes(texts, nearness.min_agreement))
    words = checkpoint_and_cleanup(_words(docs, candidates))
    edges = _aligned(
        checkpoint_and_cleanup(_pivot_pairs(candidates, nearness)), words, nearness
    )
    components = checkpoint_and_cleanup(connected_components(edges))
    remaining_pairs = checkpoint_and_cleanup(
        find_cross_class_pairs(
            _with_component_labels(candidates, components), words, nearness
        )
    )
    if not remaining_pairs.isEmpty():
        edges = edges.unionByName(_aligned(remaining_pairs, words, nearness))
        components = checkpoint_and_cleanup(connected_components(edges))

    labels = _with_component_labels(texts.select("node", "content"), components).drop(
        "node"
    )
    members = salted_join(sketches.select(*DOC_KEY, "content"), labels, ["content"])
    members = checkpoint_and_cleanup(members.drop("content"))
    class_aggs = F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("size")
    return members, members.groupBy("label").agg(*class_aggs)


def _compute_sketches(docs: DataFrame, nearness: NearDuplicateCriteria) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = [
                (xxhash.xxh3_128_digest(words), len(words), nearness.sketch(words))
                for words in word_hashes(batch["text"])
            ]
            content_hashes, word_counts, sketches = zip(*features)
            columns = {name: batch[name] for name in DOC_KEY} | {
                "content": pa.array(content_hashes, pa.binary()),
                "n_words": pa.array(word_counts, pa.int32()),
                "sketch": list_array(sketches, np.int64),
            }
            yield pa.record_batch(columns)

    return select_keyed_text(docs).mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _with_probes(texts: DataFrame, min_agreement: int) -> DataFrame:
    """Keep the texts that may have a candidate match and add the buckets to search (``probes``)."""
    shared_buckets = filter_duplicate_keys(
        texts.select("node", F.explode("sketch").alias("bucket")), "bucket"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    node_buckets = shared_buckets.groupBy("node").agg(rarest_first.alias("buckets"))
    num_probes = F.size("buckets") - min_agreement + 1
    probes = node_buckets.where(num_probes > 0).select(
        "node", F.slice("buckets", 1, num_probes).alias("probes")
    )
    return texts.drop("sketch").join(probes.hint("shuffle_hash"), "node")


def _words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's ``words`` as packed 32-bit hashes, and their ``parities`` bitmap."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = list(word_hashes(batch["text"]))
            columns = {
                "node": batch["node"],
                "words": [
                    text_hashes.astype(np.uint32).tobytes() for text_hashes in hashes
                ],
                "parities": list(map(OrderMinHash(words=1).parities, hashes)),
            }
            yield pa.record_batch(columns)

    texts = select_keyed_text(docs).join(
        candidates.select(*DOC_KEY, "node").hint("shuffle_hash"), DOC_KEY
    )
    return texts.mapInArrow(encode_words, WORDS_SCHEMA).dropDuplicates(["node"])


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("root", "node")).drop("root")


def _pivot_pairs(candidates: DataFrame, nearness: NearDuplicateCriteria) -> DataFrame:
    """Pair each text with the shortest text in each of its buckets.

    The shortest text is the pivot because it has the least content beyond what the texts share.
    """
    members = candidates.select(
        "node", "n_words", "content", F.explode("probes").alias("bucket")
    )
    shortest = F.min(F.struct("n_words", "content", "node")).alias("pivot")
    paired = salted_join(
        members,
        checkpoint_and_cleanup(members.groupBy("bucket").agg(shortest)),
        ["bucket"],
    )
    pair_filter = (
        f"node <> pivot.node AND pivot.n_words + 1 > {nearness.similarity} * n_words"
    )
    return (
        paired.where(pair_filter).selectExpr("node AS a", "pivot.node AS b").distinct()
    )


def _aligned(
    pairs: DataFrame, words: DataFrame, nearness: NearDuplicateCriteria
) -> DataFrame:
    """Filter materialized pairs (``a``, ``b``) by edit distance. ``b`` may be heavily skewed."""

    def is_near_duplicate(*texts: pa.BinaryScalar) -> bool:
        left, right = (np.frombuffer(text.as_buffer(), np.uint32) for text in texts)
        return within_edit_distance(
            left, right, nearness.edits_allowed(max(len(left), len(right)))
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = pa.array(
                map(is_near_duplicate, batch["a_words"], batch["b_words"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(is_match)

    a_words, b_words = (
        words["node", "words"].toDF(side, f"{side}_words") for side in "ab"
    )
    pairs = salted_join(pairs, b_words, ["b"]).join(a_words, "a")
    repartitioned = pairs.repartition(
        num_shuffle_partitions(pairs.sparkSession), "a", "b"
    )
    return checkpoint_and_cleanup(
        repartitioned.mapInArrow(verify_pairs, "a long, b long")
    )
