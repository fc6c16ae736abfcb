"""Suffix array and longest common prefix (LCP) construction using DataFrame operations.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by their first 1, 2, 4, ... symbols. A rank
is the number of smaller suffixes, so it is final once it is unique, and that suffix is no longer
refined. Equal keys are aggregated before ranking, and ranks are computed with a two-level blocked
prefix sum. This keeps each window partition to roughly the square root of the row count, however
skewed the symbol distribution is.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from understory.llm.frames import checkpoint_and_cleanup
from understory.operators.skew import salted_join

POSITION_KEY = ["sequence", "position"]


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array from materialized rows of ``sequence``, ``position`` and ``symbol``.

    Sequence numbers must be non-negative, and positions within a sequence must be consecutive. Each
    suffix gets a zero-based ``rank`` and an ``lcp``, the length of its common prefix with the
    previous suffix in rank order. Symbols are ordered by hash, and each sequence ends with a unique
    sentinel that sorts before all symbols.
    """
    ranked = checkpoint_and_cleanup(
        _rank_suffixes(symbols, block_size(symbols.count())).join(symbols, POSITION_KEY)
    )
    return _with_lcp(ranked.select(*POSITION_KEY, "symbol", "rank", "known"))


def block_size(num_rows: int) -> int:
    """Return the block size that balances the number of blocks and the ranks per block."""
    return math.isqrt(num_rows) + 1


def with_lcp_intervals(
    suffixes: DataFrame, min_length: int, ranks_per_block: int
) -> DataFrame:
    """Add ``interval``, the lowest rank among suffixes with the same ``min_length`` prefix."""
    interval_start = F.when(F.col("lcp") < min_length, F.col("rank"))
    blocked = suffixes.withColumn("block", F.expr(f"rank DIV {ranks_per_block}"))
    # This unpartitioned window sees one row per block and finds the last interval start before it.
    prior_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_starts = blocked.groupBy("block").agg(F.max(interval_start).alias("opened"))
    carryover = last_starts.select(
        "block", F.max("opened").over(prior_blocks).alias("carried")
    )
    filled = blocked.withColumn(
        "interval",
        F.max(interval_start).over(Window.partitionBy("block").orderBy("rank")),
    )
    joined = filled.join(carryover, "block").withColumn(
        "interval", F.coalesce("interval", "carried")
    )
    return joined.drop("block", "carried")


def _rank_suffixes(symbols: DataFrame, ranks_per_block: int) -> DataFrame:
    """Compute final ranks and ``known``, the depth at which each split from the previous rank."""
    zero = F.lit(0).cast("long")
    keys = symbols.select(
        *POSITION_KEY, zero.alias("rank"), zero.alias("known"), F.expr("symbol AS next")
    )
    suffixes = checkpoint_and_cleanup(
        _with_next_rank(
            _refine_ranks(keys, F.pmod(F.xxhash64("next"), ranks_per_block), 0), 1
        )
    )
    finished = [suffixes.where("ties = 1 AND NOT needed")]
    depth = 1
    # Sentinels are negative and may sort in any fixed order, as long as all suffixes use the same.
    block_id = F.expr(
        f"if(next < 0, -1 - pmod(xxhash64(next), {ranks_per_block}), next DIV {ranks_per_block})"
    )
    while (max_ties := suffixes.agg(F.max("ties")).first()[0] or 0) > 1:
        refined = _refine_small_groups(
            suffixes.where(f"ties BETWEEN 2 AND {ranks_per_block}"), block_id, depth
        )
        if max_ties > ranks_per_block:
            large_groups = _refine_ranks(
                suffixes.where(f"ties > {ranks_per_block}"), block_id, depth
            )
            refined = refined.unionByName(large_groups)
        still_needed = suffixes.where("ties = 1 AND needed").select(*refined.columns)
        depth *= 2
        suffixes = checkpoint_and_cleanup(
            _with_next_rank(refined.unionByName(still_needed), depth)
        )
        finished.append(suffixes.where("ties = 1 AND NOT needed"))
    return functools.reduce(DataFrame.unionByName, finished).select(
        *POSITION_KEY, "rank", "known"
    )


def _refine_ranks(suffixes: DataFrame, block_id: Column, depth: int) -> DataFrame:
    """Break ties within each rank by ``next``. ``block_id`` must be non-decreasing in ``next``."""

    def exclusive_prefix_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("count").over(running_window) - F.col("count")

    counts = suffixes.groupBy("rank", "next").count().withColumn("block", block_id)
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("rank", "block").orderBy("next")
    )
    block_offset = exclusive_prefix_sum(Window.partitionBy("rank").orderBy("block"))
    block_totals = counts.groupBy("rank", "block").agg(F.sum("count").alias("count"))
    block_starts = block_totals.select("rank", "block", block_offset.alias("start"))
    rank_offsets = counts.withColumn("step", local_offset).join(
        block_starts, ["rank", "block"]
    )
    rank_offsets = rank_offsets.selectExpr(
        "rank", "next", "start + step AS step", "count"
    )
    return _update_ranks(salted_join(suffixes, rank_offsets, ["rank", "next"]), depth)


def _refine_small_groups(
    suffixes: DataFrame, block_id: Column, depth: int
) -> DataFrame:
    """Single-shuffle variant of :func:`_refine_ranks` for tie groups that fit in one block."""
    rank_window = Window.partitionBy("rank").orderBy(block_id, "next")
    tie_window = Window.partitionBy("rank", "next")
    columns = {
        "step": F.rank().over(rank_window) - 1,
        "count": F.count("*").over(tie_window),
    }
    return _update_ranks(suffixes.withColumns(columns), depth)


def _update_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    known_expr = f"if(step > 0, {depth}L, known) AS known"
    return suffixes.selectExpr(
        *POSITION_KEY, "rank + step AS rank", known_expr, "count AS ties"
    )


def _with_next_rank(suffixes: DataFrame, depth: int) -> DataFrame:
    """Add the rank ``depth`` symbols ahead, and whether a tied suffix needs this suffix's rank.

    If a suffix is tied at twice the depth, the suffix ``depth`` symbols ahead is tied now. A rank
    that is not needed in this iteration is therefore never needed later.
    """
    position_window = Window.partitionBy("sequence").orderBy("position")
    next_rank = F.max("rank").over(position_window.rangeBetween(depth, depth))
    is_needed = F.max(F.col("ties") > 1).over(
        position_window.rangeBetween(-depth, -depth)
    )
    return suffixes.withColumns(
        {
            "next": F.coalesce(next_rank, -1 - F.col("sequence")),
            "needed": F.coalesce(is_needed, F.lit(False)),
        }
    )


def _with_lcp(ranked: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing only irreducible pairs (Kärkkäinen, Manzini and Puglisi, 2009).

    If a suffix and its predecessor in rank order are preceded by the same symbol, their LCP is one
    less than that of the suffixes one position earlier. All other adjacent pairs have an LCP of at
    least ``known`` and less than twice that, so comparing them takes O(n log n) rows in total.
    """
    position_window = Window.partitionBy("sequence").orderBy("position")
    suffixes = ranked.withColumn("preceding", F.lag("symbol").over(position_window))
    predecessors = suffixes.selectExpr(
        "rank + 1 AS rank",
        "sequence AS other",
        "position AS start",
        "preceding AS other_preceding",
    )
    pairs = suffixes.join(predecessors, "rank", "left")
    irreducible = pairs.where("known > 0 AND (preceding = other_preceding) IS NOT TRUE")

    probes = irreducible.select(
        *POSITION_KEY,
        "other",
        "start",
        F.expr("explode(sequence(known, 2 * known - 1)) AS step"),
    ).withColumns({"here": F.expr("position + step"), "there": F.expr("start + step")})
    left_symbols = ranked.selectExpr("sequence", "position AS here", "symbol AS ours")
    right_symbols = ranked.selectExpr(
        "sequence AS other", "position AS there", "symbol AS theirs"
    )
    compared = probes.join(left_symbols, ["sequence", "here"], "left")
    compared = compared.join(right_symbols, ["other", "there"], "left")
    mismatches = compared.where("(ours = theirs) IS NOT TRUE")
    match_ends = mismatches.groupBy(*POSITION_KEY).agg(F.min("here").alias("end"))

    match_end = F.when(F.col("known") == 0, F.col("position")).otherwise(F.col("end"))
    lcp = F.last(match_end, ignorenulls=True).over(position_window) - F.col("position")
    return ranked.join(match_ends, POSITION_KEY, "left").select(
        *POSITION_KEY, "rank", lcp.alias("lcp")
    )
