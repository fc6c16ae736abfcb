"""Approximate nearest neighbor search by inner product, using random-projection forests.

One tree, fitted on a bounded sample, partitions the vectors into :mod:`understory.llm.regions`.
Each region is hash-partitioned by id into shards of bounded size, so duplicate vectors cannot skew
a task, and each shard builds its own forest. Queries are routed in blocks to their most promising
regions. There the trees select candidate leaves, whose vectors are scored exactly. The top results
from each shard are then merged into the final ranking.

The number of regions and leaves a query must search depends on the data. A sample of queries is
therefore also searched exhaustively, and both numbers are increased until recall on that sample
meets the target.
"""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understory.functions.batches import small_frame, to_matrix
from understory.llm.arrays import counts_to_offsets, positions_within_groups
from understory.llm.frames import checkpoint_and_cleanup
from understory.llm.projection_trees import ProjectionForest
from understory.llm.regions import MAX_SAMPLE_VALUES, Regions
from understory.operators.sizing import broadcast_if_small, num_shuffle_partitions

SHARD_VALUES = 1 << 20
SHARD_ROWS = 1 << 15
MIN_REGIONS = 4
# Shards are replicated once per query block, so block size scales with the index, up to shard size.
BLOCK_QUERIES_PER_SHARD = 512
# Number of queries searched exhaustively for calibration: index-wide, and per shard and block.
REGION_PROBES, PROBE_QUERIES = 256, 48
# Fraction of the misses allowed by the recall target that may come from unsearched regions.
MAX_REGION_MISS_RATE = 0.25
# Approximate number of scores a task holds in memory at once.
MAX_SCORE_CELLS = 1 << 22

REGION_KEY = ["width", "region"]
ROUTED_SCHEMA = "vec_id long, embedding array<double>, width int, region long"
NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double, region long"

# Parallel arrays of query indices, row indices and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps vectors to parallel arrays of vector indices and regions.
RouteFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ForestIndex:
    """A nearest neighbor index stored as two tables, which can be saved as Parquet and reloaded.

    ``shards`` has one row per shard. ``router`` has a single row holding the regions for the most
    common width (vector dimension). Vectors of each other width form a single region.

    Vectors and queries are rows of ``vec_id`` and ``embedding``; other columns are ignored. Rows
    with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. A query is compared only with vectors of the same width. Rows that share
    an id count as one item, which gets their highest score.
    """

    shards: DataFrame
    router: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, trees: int = 32, leaf_size: int = 48, seed: int = 42
    ) -> ForestIndex:
        """Build an index over all valid rows."""
        if min(trees, leaf_size) < 1:
            raise ValueError(
                f"trees and leaf_size must be at least 1, got {trees}, {leaf_size}"
            )

        def build_shard(rows: pa.Table) -> pa.Table:
            shard_seed = seed + rows["region"][0].as_py() + rows["part"][0].as_py()
            shard = _Shard.of(*_unpack_vectors(rows), trees, leaf_size, shard_seed)
            return _build_part_row(
                rows, _to_bytes(*shard.forest, shard.vectors, shard.ids, shard.copies)
            )

        valid_df = _usable(vectors)
        regions = _fit_regions(valid_df, seed)
        shards = _partition_and_encode(
            _route_to_regions(valid_df, regions.width, regions.homes),
            SHARD_ROWS,
            build_shard,
        )
        router = [(_to_bytes(*regions.tree, regions.radius),)]
        return cls(
            checkpoint_and_cleanup(shards),
            small_frame(vectors.sparkSession, router, "data binary"),
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbors, excluding the query itself.

        If there are fewer than ``k`` other items, all are returned. Output columns are
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double
        precision. Ties go to the smaller id. A ``recall`` of 1 searches exhaustively.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(f"needs k >= 1 and 0 < recall <= 1, got {k}, {recall}")

        def encode_block(rows: pa.Table) -> pa.Table:
            return _build_part_row(rows, _to_bytes(*_unpack_vectors(rows)))

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for region, shard, block in zip(*batch.columns):
                    yield from _search_shard(
                        region, shard, *_from_bytes(block), k, recall
                    )

        *tree, radius = _from_bytes(self.router.toArrow()["data"][0])
        regions = Regions(ProjectionForest(*tree), float(radius))
        valid_df = checkpoint_and_cleanup(_usable(queries))
        route = partial(
            regions.visits, wanted=self._regions_needed(regions, valid_df, k, recall)
        )
        block_rows = min(BLOCK_QUERIES_PER_SHARD * self.shards.count(), SHARD_ROWS)
        blocks = checkpoint_and_cleanup(
            _partition_and_encode(
                _route_to_regions(valid_df, regions.width, route),
                block_rows,
                encode_block,
            )
        )
        return _merge_top_k(
            self._visits(blocks).mapInArrow(search_blocks, NEIGHBOR_SCHEMA), k
        ).drop("region")

    def measure_recall(self, queries: DataFrame, k: int, recall: float = 0.95) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbors."""
        retrieved = self.search(queries, k, recall).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        ground_truth = self.search(queries, k, 1.0).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]

    def _regions_needed(
        self, regions: Regions, queries: DataFrame, k: int, recall: float
    ) -> int:
        """Return the number of regions to search per query.

        The number is large enough to include a region with ``k`` other items, or else all regions.
        """
        shards = self.shards.where(F.col("width") == regions.width)
        sizes = shards.groupBy("region").agg(F.sum("items").alias("items"))
        min_regions = regions.size - sizes.where(F.col("items") > k).count() + 1
        queries = queries.where(F.col("width") == regions.width)
        if recall == 1 or min_regions >= regions.size or not (count := queries.count()):
            return regions.size

        sample_size = min(REGION_PROBES, MAX_SAMPLE_VALUES // regions.width + 1)
        ids, probes = _sample_vectors(queries, count, sample_size, seed=0)
        ids, unique_idx = np.unique(ids, return_index=True)
        probes = probes[unique_idx]

        def search_exhaustively(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for region, shard in zip(*batch.columns):
                    yield from _search_shard(region, shard, ids, probes, k, 1.0)

        ground_truth = _merge_top_k(
            shards.select("region", "data").mapInArrow(
                search_exhaustively, NEIGHBOR_SCHEMA
            ),
            k,
        )
        neighbor_counts = np.zeros((len(probes), regions.size), np.int64)
        for query_id, region, num_neighbors in (
            ground_truth.groupBy("query_id", "region").count().collect()
        ):
            neighbor_counts[ids.searchsorted(query_id), region] = num_neighbors
        return regions.visits_needed(
            probes,
            neighbor_counts,
            1 - MAX_REGION_MISS_RATE * (1 - recall),
            min_regions,
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Join every query block with every shard in its region."""

        def replicate(
            df: DataFrame, name: str, other_df: DataFrame, other_name: str
        ) -> DataFrame:
            joined = df.drop("parts").join(
                other_df.select(*REGION_KEY, "parts").distinct(), REGION_KEY
            )
            part_numbers = f"explode(sequence(0, parts - 1)) AS {other_name}_number"
            return joined.selectExpr(
                *REGION_KEY, f"part AS {name}_number", part_numbers, f"data AS {name}"
            )

        join_keys = [*REGION_KEY, "shard_number", "block_number"]
        num_partitions = num_shuffle_partitions(blocks.sparkSession)
        shards = replicate(self.shards, "shard", blocks, "block").repartition(
            num_partitions, *join_keys
        )
        blocks = replicate(blocks, "block", self.shards, "shard").repartition(
            num_partitions, *join_keys
        )
        return shards.join(blocks.hint("merge"), join_keys).select(
            "region", "shard", "block"
        )


@dataclass(frozen=True, eq=False)
class _Shard:
    """A forest over deduplicated ``vectors``.

    ``copies`` is the number of ids per vector. ``ids`` lists them by vector, in ascending order.
    """

    forest: ProjectionForest
    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, *forest_args: int) -> _Shard:
        unique_vectors, row_idx = np.unique(vectors, axis=0, return_inverse=True)
        row_idx, ids = np.unique([row_idx, ids], axis=1)
        return cls(
            ProjectionForest.grow(unique_vectors, *forest_args),
            unique_vectors,
            ids,
            np.bincount(row_idx),
        )

    def answer(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the shard's top matches per query. Fetches ``k + 1`` to allow for a self-match."""
        num_leaves = self._leaves_needed(queries, k + 1, recall)
        scores_per_query = (
            num_leaves * self.forest.leaves.shape[1]
            if num_leaves
            else len(self.vectors)
        )
        for chunk in np.array_split(
            np.arange(len(queries)),
            1 + len(queries) * scores_per_query // MAX_SCORE_CELLS,
        ):
            query_idx, row_idx = self._best_rows(queries[chunk], k + 1, num_leaves)
            # Compute each score separately so that identical vectors tie exactly in any shard.
            scores = (queries[chunk[query_idx]] * self.vectors[row_idx]).sum(axis=1)
            counts = np.minimum(self.copies[row_idx], k + 1)
            id_positions = np.repeat(
                counts_to_offsets(self.copies)[row_idx], counts
            ) + positions_within_groups(counts)
            repeated_query_ids = np.repeat(query_ids[chunk[query_idx]], counts)
            ids = self.ids[id_positions]
            columns = {
                "query_id": repeated_query_ids,
                "vec_id": ids,
                "score": np.repeat(scores, counts),
            }
            yield pa.record_batch(columns).filter(repeated_query_ids != ids)

    def _leaves_needed(self, queries: np.ndarray, k: int, recall: float) -> int | None:
        if recall == 1:
            return None
        probes = queries[:: math.ceil(len(queries) / PROBE_QUERIES)]
        ground_truth = set(zip(*self._best_rows(probes, k, None)))
        num_leaves = self.forest.trees
        while num_leaves < len(self.forest.leaves):
            if len(
                ground_truth & set(zip(*self._best_rows(probes, k, num_leaves)))
            ) >= recall * len(ground_truth):
                break
            num_leaves = math.ceil(1.4 * num_leaves)
        return num_leaves

    def _best_rows(
        self, queries: np.ndarray, k: int, num_leaves: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) index pairs for each query's top ``k`` rows.

        Searches each query's best leaves, or all rows if ``num_leaves`` is None.
        """
        k = min(k, len(self.vectors))
        if num_leaves is not None:
            return self._top(*self._rerank(queries, k, num_leaves), k)[:2]
        scores = queries @ self.vectors.T
        query_idx, row_idx = np.nonzero(scores >= np.partition(scores, -k)[:, -k, None])
        return self._top(query_idx, row_idx, scores[query_idx, row_idx], k)[:2]

    def _rerank(self, queries: np.ndarray, k: int, num_leaves: int) -> ScoredPairs:
        """Score the rows of each query's best leaves exactly, and keep at least the top ``k``."""
        query_idx, leaf_idx = self.forest.best_leaves(
            queries, max(num_leaves, self.forest.leaves_holding(k))
        )
        order = np.argsort(leaf_idx)
        query_idx = query_idx[order]
        leaf_idx = leaf_idx[order]
        scores = np.empty((len(leaf_idx), self.forest.leaves.shape[1]))
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(leaf_idx)) + 1, len(leaf_idx)]
        ):
            leaf_vectors = self.vectors[self.forest.leaves[leaf_idx[start]]]
            np.matmul(
                queries[query_idx[start:end]], leaf_vectors.T, out=scores[start:end]
            )

        # Use the k-th highest per-leaf maximum as a threshold to prune most rows before sorting.
        leaf_best_rows = self.forest.leaves[leaf_idx, scores.argmax(axis=1)]
        top_query_idx, _, top_scores = self._top(
            query_idx, leaf_best_rows, scores.max(axis=1), k
        )
        is_kth = positions_within_groups(np.bincount(top_query_idx)) == k - 1
        thresholds = np.full(len(queries), -np.inf)
        thresholds[top_query_idx[is_kth]] = top_scores[is_kth]
        pair_idx, slot_idx = np.nonzero(~(scores < thresholds[query_idx, None]))
        return (
            query_idx[pair_idx],
            self.forest.leaves[leaf_idx[pair_idx], slot_idx],
            scores[pair_idx, slot_idx],
        )

    def _top(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray, k: int
    ) -> ScoredPairs:
        """Return each query's top ``k`` distinct rows in rank order; ties go to the smaller id."""
        _, unique_idx = np.unique(
            query_idx * len(self.vectors) + row_idx, return_index=True
        )
        first_ids = self.ids[counts_to_offsets(self.copies)[row_idx[unique_idx]]]
        order = unique_idx[
            np.lexsort((first_ids, -scores[unique_idx], query_idx[unique_idx]))
        ]
        top_idx = order[positions_within_groups(np.bincount(query_idx[unique_idx])) < k]
        return query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def _search_shard(
    region: pa.Scalar, shard_data: pa.Scalar, *search_args: object
) -> Iterator[pa.RecordBatch]:
    """Deserialize a shard, run :meth:`_Shard.answer` and append the ``region`` column."""
    *forest, vectors, ids, copies = _from_bytes(shard_data)
    for batch in _Shard(ProjectionForest(*forest), vectors, ids, copies).answer(
        *search_args
    ):
        yield batch.append_column("region", pa.repeat(region, len(batch)))


def _merge_top_k(shard_results: DataFrame, k: int) -> DataFrame:
    """Merge the results from all shards into each query's top ``k`` items."""
    grouped = shard_results.repartition("query_id").groupBy("query_id", "vec_id")
    best_scores = grouped.agg(
        F.max("score").alias("score"), F.max_by("region", "score").alias("region")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = best_scores.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "region"
    )
    return ranked.where(F.col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding, and add their ``width``."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    typed_df = vectors.selectExpr("bigint(vec_id)", "CAST(embedding AS array<double>)")
    valid_df = typed_df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.withColumn("width", F.size("embedding"))


def _fit_regions(valid_df: DataFrame, seed: int) -> Regions:
    """Fit regions for the most common width: about one per shard, limited by the sample size."""
    most_common = (
        valid_df.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if most_common is None:
        return Regions.fit(np.ones((1, 1)), 1, seed)
    width, count = most_common
    num_regions = max(
        math.ceil(count / min(SHARD_ROWS, SHARD_VALUES / width)), MIN_REGIONS
    )
    same_width_df = valid_df.where(F.col("width") == width)
    _, sample = _sample_vectors(
        same_width_df, count, Regions.sample_size(num_regions, width), seed
    )
    return Regions.fit(sample, num_regions, seed)


def _sample_vectors(
    df: DataFrame, count: int, most: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample 1 to ``most`` of the ``count`` rows by seeded hash and return their ids and vectors."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(count))
    # Filter first so that each task does not return ``most`` rows. Duplicate rows share a hash, so
    # they can defeat the filter.
    sample = (
        df.where(sample_key < most).orderBy(sample_key, "vec_id").limit(most).toArrow()
    )
    return _unpack_vectors(
        sample if len(sample) else df.orderBy(sample_key, "vec_id").limit(1).toArrow()
    )


def _route_to_regions(
    valid_df: DataFrame, width: int, route: RouteFunction
) -> DataFrame:
    """Emit rows of this ``width`` once per routed ``region``; assign other rows to region 0."""

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches_width = np.asarray(batch["width"]) == width
            matching = batch.filter(matches_width)
            others = batch.filter(~matches_width)
            row_idx, regions = route(to_matrix(matching["embedding"], width))
            for chunk in np.array_split(
                np.arange(len(row_idx)), 1 + len(row_idx) * width // SHARD_VALUES
            ):
                yield matching.take(row_idx[chunk]).append_column(
                    "region", pa.array(regions[chunk])
                )
            yield others.append_column("region", pa.repeat(0, len(others)))

    return valid_df.mapInArrow(assign_regions, ROUTED_SCHEMA)


def _partition_and_encode(
    routed_df: DataFrame, max_rows: int, encode: Callable
) -> DataFrame:
    """Hash-partition each region's rows into ``parts`` of bounded size, and encode each part."""
    rows_per_part = f"greatest(least({max_rows}, {SHARD_VALUES} / width), 1)"
    parts_expr = f"ceil(count / {rows_per_part}) AS parts"
    part_counts = checkpoint_and_cleanup(
        routed_df.groupBy(*REGION_KEY).count().selectExpr(*REGION_KEY, parts_expr)
    )
    partitioned = routed_df.join(
        broadcast_if_small(part_counts, part_counts.count()), REGION_KEY
    )
    partitioned = partitioned.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    partitioned = partitioned.repartition(
        num_shuffle_partitions(routed_df.sparkSession), *REGION_KEY, "part"
    )
    schema = "width int, region long, part long, parts long, items long, data binary"
    return partitioned.groupBy(*REGION_KEY, "part").applyInArrow(encode, schema)


def _unpack_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return np.asarray(rows["vec_id"]), to_matrix(
        rows["embedding"], rows["width"][0].as_py()
    )


def _build_part_row(rows: pa.Table, data: bytes) -> pa.Table:
    part_columns = {name: rows[name][:1] for name in (*REGION_KEY, "part", "parts")}
    return pa.table(
        part_columns | {"items": [len(rows["vec_id"].unique())], "data": [data]}
    )


def _to_bytes(*arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def _from_bytes(data: pa.BinaryScalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data.as_py())).values())
