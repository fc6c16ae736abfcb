"""Find the remaining near-duplicate candidate pairs in buckets that contain multiple classes.

Texts with a common passage collide in many buckets, so buckets with largely the same texts are
pooled and each text is shuffled once per pool. A pool is compared in tiles of bounded size. Texts
in its largest class are never compared with each other, so a group of duplicates takes linear time.

Pruning uses only valid lower bounds on edit distance. Pairs are pruned by length difference and by
unmatched words, first ignoring order and then respecting it. Texts are pruned by the shingles
unique to their class. Distinct texts that mostly share one template pass the shingle filter, so
all their pairs are compared. When many pairs remain, their exact distances are computed in a batch,
and an edge is emitted only if it connects classes that the tile's other edges do not.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory import limits
from understory.llm.alignment import edit_distances, unmatched_in_order
from understory.llm.arrays import list_array, iter_sorted_groups
from understory.llm.frames import checkpoint_and_cleanup
from understory.llm.order_minhash import (
    NearDuplicateCriteria,
    kmer_difference_lower_bound,
)
from understory.operators.sizing import num_shuffle_partitions
from understory.operators.skew import hot_keys_from_counts, lookup_join

# Approximate maximum number of texts on each side of a tile.
MAX_TILE_TEXTS = 1_024
# Number of buckets processed per batch when checking a tile for shared buckets.
MATCHED_BUCKETS = 512
# Above this many texts outside a bucket's largest class, counting shingles is cheaper than
# pairwise comparison.
CROWDED_TEXTS = 2_048
# Batch alignment needs at least this many pairs of similar length, and at least one pair per this
# many words. Below either threshold, aligning pairs individually is cheaper.
MATCHED_PAIRS, WORDS_PER_MATCHED_PAIR = 8, 32

POOL_COLUMNS = ["pool", "size", "largest", "outside"]
TILE_KEY = ["pool", "tile_row", "tile_column"]
TILE_COLUMNS = ["node", "label", "n_words", "here", "before", "parities", "words"]


def find_cross_class_pairs(
    texts: DataFrame, words: DataFrame, nearness: NearDuplicateCriteria
) -> DataFrame:
    """Return distinct pairs (``a``, ``b``) that connect the same labels as all candidate pairs.

    ``texts`` has columns ``node``, ``label``, ``n_words`` and ``probes``. ``words`` has each node's
    ``words`` and their ``parities``.
    """
    probes_df = checkpoint_and_cleanup(
        texts.select("node", "label", "n_words", "probes")
    )
    buckets, hot = _find_mixed_buckets(probes_df)
    crowded = buckets.where(F.col("outside") > CROWDED_TEXTS).select("bucket")
    if not crowded.isEmpty():
        probes_df = _prune_probes(probes_df, crowded, hot, words, nearness)
        buckets, hot = _find_mixed_buckets(probes_df)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            _find_candidate_pairs(tile, nearness)
            for tile in iter_sorted_groups(batches, TILE_KEY)
        )
        return (pa.record_batch({"a": a, "b": b}) for a, b in pairs if len(a))

    members = _explode_bucket_members(probes_df)
    members = lookup_join(
        members, _assign_pools(buckets, members, hot), ["bucket"], hot=hot
    )
    tiled = _tiled(_build_pool_members(members, words))
    by_tile = tiled.repartition(num_shuffle_partitions(tiled.sparkSession), *TILE_KEY)
    return by_tile.sortWithinPartitions(*TILE_KEY).mapInArrow(
        compare_tiles, "a long, b long"
    )


def _explode_bucket_members(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", F.explode("probes")).drop("probes")


def _build_pool_members(members: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per text and pool.

    ``here`` lists the text's buckets in this pool, and ``before`` its buckets in earlier pools.
    """
    pool_buckets = F.collect_list(F.struct("pool", "bucket")).alias("places")
    pools = F.collect_set(F.struct(*POOL_COLUMNS)).alias("pools")
    by_node = checkpoint_and_cleanup(
        members.groupBy("node", "label", "n_words").agg(pool_buckets, pools)
    )
    pool_members = by_node.join(words, "node").select("*", F.inline("pools"))
    bucket_cols = {
        "here": F.expr("filter(places, each -> each.pool = pool).bucket"),
        "before": F.expr("filter(places, each -> each.pool < pool).bucket"),
    }
    return pool_members.withColumns(bucket_cols).select(*POOL_COLUMNS, *TILE_COLUMNS)


def _find_mixed_buckets(texts: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return statistics for each bucket with multiple classes, and the hot keys.

    The statistics are those of :func:`_aggregate_class_counts` plus the ``shortest`` text. A large
    single-class bucket is also a hot key, because its members are shuffled before a join drops them.
    """
    shortest = F.min(F.struct("n_words", "node")).alias("shortest")
    class_counts = (
        _explode_bucket_members(texts)
        .groupBy("bucket", "label")
        .agg(F.count("*").alias("count"), shortest)
    )
    bucket_stats = _aggregate_class_counts(
        class_counts, "bucket", "min(shortest).node AS shortest"
    )
    bucket_stats = checkpoint_and_cleanup(
        bucket_stats.where(f"outside > 0 OR size >= {limits.HOT_KEY_ROWS}")
    )
    return bucket_stats.where("outside > 0"), hot_keys_from_counts(
        bucket_stats, "bucket", "size"
    )


def _aggregate_class_counts(
    class_counts: DataFrame, key: str, *extra_aggs: str
) -> DataFrame:
    """Return each key's ``size``, ``largest`` class and number of texts ``outside`` that class."""
    return class_counts.groupBy(key).agg(
        F.sum("count").alias("size"),
        F.max_by("label", F.struct("count", "label")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
        *map(F.expr, extra_aggs),
    )


def _assign_pools(
    buckets: DataFrame, members: DataFrame, hot: Mapping[int, int]
) -> DataFrame:
    """Assign each bucket to a ``pool`` and attach the pool's class statistics.

    A pool is identified by one of its buckets. Buckets with the same shortest text form a pool,
    unless tiling the pool would replicate more rows than tiling each bucket separately.
    """
    replication = f"ceil(outside / {MAX_TILE_TEXTS})"
    costs = buckets.selectExpr("bucket", "shortest", f"{replication} AS apart")
    member_costs = lookup_join(members, costs, ["bucket"], hot=hot).withColumnRenamed(
        "bucket", "pool"
    )
    pool_aggs = "min(pool) AS pool", "sum(apart) AS apart"
    text_count = F.count_distinct("node").alias("count")
    class_counts = member_costs.groupBy("shortest", "label").agg(
        text_count, *map(F.expr, pool_aggs)
    )
    pools = _aggregate_class_counts(class_counts, "shortest", *pool_aggs).where(
        f"size * {replication} <= apart"
    )
    pools = pools.select("shortest", F.struct(*POOL_COLUMNS).alias("joint"))
    joined = buckets.withColumn("pool", F.col("bucket")).join(pools, "shortest", "left")
    assignments = joined.select(
        "bucket", F.coalesce("joint", F.struct(*POOL_COLUMNS)).alias("chosen")
    )
    return checkpoint_and_cleanup(assignments.select("bucket", "chosen.*"))


def _prune_probes(
    texts: DataFrame,
    crowded: DataFrame,
    hot: Mapping[int, int],
    words: DataFrame,
    nearness: NearDuplicateCriteria,
) -> DataFrame:
    """Remove crowded buckets from the probes of texts that cannot match another class in them."""
    crowded_members = lookup_join(
        _explode_bucket_members(texts), crowded, ["bucket"], hot=hot
    )
    crowded_texts = checkpoint_and_cleanup(
        crowded_members.groupBy("node", "label").agg(
            F.collect_list("bucket").alias("left")
        )
    )
    prunable = crowded_texts.join(
        _filter_by_shingle_overlap(crowded_texts, words, nearness), "node", "left_anti"
    )
    probes = F.coalesce(F.array_except("probes", "left"), "probes").alias("probes")
    joined = texts.join(prunable.drop("label"), "node", "left")
    return checkpoint_and_cleanup(joined.select("node", "label", "n_words", probes))


def _filter_by_shingle_overlap(
    texts: DataFrame, words: DataFrame, nearness: NearDuplicateCriteria
) -> DataFrame:
    """Return the nodes that share enough shingles with the union of all other classes.

    With shingles of k words, an edit changes at most k shingles. Pairing with a longer text allows
    more edits, but each extra word requires an insertion, which changes at most k - 1 shingles.
    """

    def hash_shingles(packed_words: pa.Array) -> pa.Array:
        hashes = (
            np.frombuffer(packed.as_buffer(), np.uint32) for packed in packed_words
        )
        return list_array(
            [nearness.sketcher.kmers(text_hashes)[0] for text_hashes in hashes],
            np.int64,
        )

    shingles_col = F.arrow_udf(hash_shingles, "array<long>")("words").alias("shingles")
    shingles_df = checkpoint_and_cleanup(
        texts.join(words.drop("parities"), "node").select("node", "label", shingles_col)
    )
    exploded = shingles_df.selectExpr("node", "label", "explode(shingles) AS hash")
    shingle_stats = exploded.groupBy("hash").agg(
        F.expr("min(label) < max(label) AS common")
    )
    shared = lookup_join(
        exploded, checkpoint_and_cleanup(shingle_stats.where("common")), ["hash"]
    )
    sizes = shingles_df.selectExpr("node", "size(shingles) AS n")
    counts = sizes.join(shared.groupBy("node").count(), "node", "left")
    shingle_size = nearness.sketcher.words
    max_edit_rate = 1 - nearness.similarity
    max_affected_rate = max_edit_rate * max(
        shingle_size, (shingle_size - 1) / nearness.similarity
    )
    return counts.where(
        f"n - nvl(count, 0) <= {max_affected_rate} * (n + {shingle_size - 1}) + 1e-6"
    ).select("node")


def _tiled(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that pairs its ``block`` with itself or another block.

    The largest class occupies the last blocks, which are not paired with each other. A small pool
    is a single block.
    """
    outer_blocks = F.ceil(F.col("outside") / MAX_TILE_TEXTS)
    inner_blocks = F.expr(
        f"if(size > {MAX_TILE_TEXTS}, ceil((size - outside) / {MAX_TILE_TEXTS}), 0)"
    )
    is_inner = F.expr("label = largest") & (inner_blocks > 0)
    node_hash = F.xxhash64("node")
    block = F.when(is_inner, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    tiled = members.withColumn("block", block).withColumn(
        "other", F.explode(paired_blocks)
    )
    tile_coords = {
        "tile_row": F.least("block", "other"),
        "tile_column": F.greatest("block", "other"),
    }
    return tiled.withColumns(tile_coords).select(*TILE_KEY, "block", *TILE_COLUMNS)


def _find_candidate_pairs(
    tile: pa.RecordBatch, nearness: NearDuplicateCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's candidate pairs that share a bucket in this pool but in no earlier pool."""
    column_names = "node", "label", "n_words", "block"
    nodes, labels, lengths, blocks = (np.asarray(tile[name]) for name in column_names)
    rows, columns = (
        np.flatnonzero(blocks == tile[axis][0].as_py()) for axis in TILE_KEY[1:]
    )
    allowed_edits = nearness.edits_allowed(lengths)
    min_lengths = lengths - allowed_edits
    rows_2d = rows[:, None]

    is_unique_pair = (blocks[rows_2d] != blocks[columns]) | (
        nodes[rows_2d] > nodes[columns]
    )
    has_similar_length = (min_lengths[rows_2d] <= lengths[columns]) & (
        min_lengths[columns] <= lengths[rows_2d]
    )
    is_candidate = (
        (labels[rows_2d] != labels[columns]) & is_unique_pair & has_similar_length
    )
    if is_candidate.any():
        is_candidate &= _shared_bucket_mask(
            tile["here"], rows, columns
        ) & ~_shared_bucket_mask(tile["before"], rows, columns)
    pair_indices = np.nonzero(is_candidate)
    rows = rows[pair_indices[0]]
    columns = columns[pair_indices[1]]

    max_edits = np.maximum(allowed_edits[rows], allowed_edits[columns])
    if len(rows):
        min_unshared = kmer_difference_lower_bound(
            tile["parities"].to_pylist(), rows, columns
        )
        within_bound = (
            min_unshared + abs(lengths[rows] - lengths[columns]) <= 2 * max_edits
        )
        rows = rows[within_bound]
        columns = columns[within_bound]
        max_edits = max_edits[within_bound]
    if len(rows) >= MATCHED_PAIRS:
        is_required = _required_pairs_mask(tile, rows, columns, max_edits)
        rows = rows[is_required]
        columns = columns[is_required]
    return np.maximum(nodes[rows], nodes[columns]), np.minimum(
        nodes[rows], nodes[columns]
    )


def _shared_bucket_mask(
    buckets: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (row, column) pairs whose bucket lists overlap."""
    text_indices = np.repeat(
        np.arange(len(buckets)), np.asarray(buckets.value_lengths())
    )
    values = np.asarray(buckets.flatten())
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    text_indices = text_indices[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(rows), len(columns)), bool)
    num_shared = np.count_nonzero(is_shared)
    for start in range(0, num_shared, MATCHED_BUCKETS):
        in_batch = (start <= codes) & (codes < start + MATCHED_BUCKETS)
        membership = np.zeros(
            (len(buckets), min(MATCHED_BUCKETS, num_shared - start)), np.float32
        )
        membership[text_indices[in_batch], codes[in_batch] - start] = 1
        overlaps |= membership[rows] @ membership[columns].T > 0
    return overlaps


def _required_pairs_mask(
    tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs to emit.

    Pairs in length bins too small for batch alignment are all kept. The rest are verified by edit
    distance and reduced to a spanning forest over their labels.
    """
    words = [np.frombuffer(packed, np.uint32) for packed in tile["words"].to_pylist()]
    labels = np.asarray(tile["label"])
    lengths = np.asarray(tile["n_words"])
    max_lengths = np.maximum(lengths[rows], lengths[columns])
    length_bins = np.frexp(max_lengths)[1]
    is_required = np.bincount(length_bins)[length_bins] < np.maximum(
        MATCHED_PAIRS, max_lengths // WORDS_PER_MATCHED_PAIR
    )
    edges = np.flatnonzero(~is_required)
    for distance_fn in (unmatched_in_order, edit_distances):
        edges = edges[
            distance_fn(words, rows[edges], columns[edges]) <= max_edits[edges]
        ]
    is_required[edges] = _spanning_forest_mask(
        labels[rows[edges]], labels[columns[edges]]
    )
    return is_required


def _spanning_forest_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Use union-find to mark the edges whose labels are not already connected by earlier edges."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = parents.get(parent, parent)
            label = parents[label]
        return label

    in_forest = np.zeros(len(left), bool)
    for i, edge in enumerate(zip(left.tolist(), right.tolist())):
        low, high = sorted(map(find_root, edge))
        in_forest[i], parents[high] = low != high, low
    return in_forest
