"""Deduplicate runs of lines using a suffix array over line ids. No Python runs on the executors.

A line's id is a 128-bit hash of its exact text. A unique line cannot be part of a repeat, so it
terminates a sequence, and only the sequences of duplicated lines in between are sorted. In their
suffix array, all occurrences of a run form an interval whose longest common prefix (LCP) is at
least as long as the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from understory.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    with_results,
    remove_text_spans,
)
from understory.llm.frames import (
    merge_spans,
    filter_duplicate_keys,
    checkpoint_and_cleanup,
)
from understory.llm.suffix_array import (
    POSITION_KEY,
    block_size,
    build_suffix_array,
    with_lcp_intervals,
)
from understory.operators.skew import salted_join


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every run of ``min_lines`` or more lines that also starts earlier in the corpus.

    Lines are split on line feeds. Blank lines neither count toward nor interrupt a run, and are
    removed along with a run that contains them. Runs may overlap and may repeat within a document,
    but never cross document boundaries.

    Returns every row with ``kept_text``, ``n_lines``, ``n_removed_lines``, ``removed_runs`` and
    ``repeated_runs`` added. Runs are zero-based line ranges from ``start`` to ``end`` (exclusive).
    ``repeated_runs`` lists all maximal runs duplicated anywhere, including first occurrences. Null
    and empty texts have no lines and are unchanged. Ids, duplicate rows and other columns follow
    :mod:`understory.llm.documents`, so duplicate rows are not deduplicated against each other.
    """
    suffixes = _build_line_suffix_array(docs, min_lines)
    duplicate_spans = _find_duplicate_spans(suffixes, min_lines)
    results = _find_maximal_runs(suffixes, min_lines).join(
        duplicate_spans, DOC_KEY, "left"
    )

    text = F.col("row.text")
    removed = F.coalesce("spans", F.array())
    n_lines = F.when(text_or_empty(text) == "", 0).otherwise(F.size(_split_lines(text)))
    columns = {
        "kept_text": _remaining_text(),
        "n_lines": n_lines,
        "n_removed_lines": F.aggregate(
            removed, F.lit(0), lambda acc, run: acc + run.end - run.start
        ),
        "removed_runs": removed,
        "repeated_runs": F.coalesce("runs", F.array()),
    }
    return with_results(docs, checkpoint_and_cleanup(results), columns)


def without_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove the same runs as :func:`remove_repeated_lines` from ``text``, keeping the schema.

    Documents left blank by the removal are dropped.
    """
    duplicate_spans = _find_duplicate_spans(
        _build_line_suffix_array(docs, min_lines), min_lines
    )
    return remove_text_spans(docs, duplicate_spans, _remaining_text())


def _build_line_suffix_array(docs: DataFrame, min_lines: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, got {min_lines}")
    lines = checkpoint_and_cleanup(_find_candidate_lines(docs, min_lines))
    return checkpoint_and_cleanup(
        build_suffix_array(lines).join(lines.drop("symbol"), POSITION_KEY)
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _find_candidate_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return the lines in sequences of duplicated lines, each with its shortest run's ``end``."""
    lines = select_keyed_text(docs).select(
        *DOC_KEY, F.posexplode(_split_lines("text")).alias("line", "content")
    )
    # Ids are consecutive within a partition, so they number a document's non-blank lines.
    lines = lines.where(F.col("content").rlike(r"\S")).select(
        *DOC_KEY,
        "line",
        F.unhex(F.md5("content")).alias("symbol"),
        F.monotonically_increasing_id().alias("position"),
    )
    grouped = filter_duplicate_keys(checkpoint_and_cleanup(lines), "symbol").groupBy(
        *DOC_KEY, "line"
    )
    deduped = grouped.agg(
        F.min("position").alias("position"), F.min("symbol").alias("symbol")
    )

    window = Window.partitionBy(*DOC_KEY).orderBy("position")
    position = F.col("position")
    is_start = ~F.lag("position").over(window).eqNullSafe(position - 1)
    has_min_lines = (
        F.lead("position", min_lines - 1).over(window) == position + min_lines - 1
    )
    flagged = deduped.withColumns(
        {
            "opening": F.when(
                is_start, F.struct(position, has_min_lines.alias("long_enough"))
            ),
            "end": F.lead("line", min_lines - 1).over(window) + 1,
        }
    )
    sequences = flagged.withColumn(
        "opening", F.last("opening", ignorenulls=True).over(window)
    )
    return sequences.where("opening.long_enough").selectExpr(
        *DOC_KEY, "line", "end", "opening.position AS sequence", "position", "symbol"
    )


def _find_duplicate_spans(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's ``spans`` covered by runs that are not first in their LCP interval."""
    runs = with_lcp_intervals(suffixes, min_lines, block_size(suffixes.count()))
    runs = checkpoint_and_cleanup(
        runs.select("interval", F.struct(*DOC_KEY, "line").alias("place"), "end")
    )
    interval_stats = runs.groupBy("interval").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    repeated_runs = salted_join(
        runs, checkpoint_and_cleanup(interval_stats.where("n > 1")), ["interval"]
    )
    duplicates = repeated_runs.where("place <> first")
    return merge_spans(
        duplicates.selectExpr("place.*", "place.line AS start", "end"), DOC_KEY
    )


def _find_maximal_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's repeated ``runs`` that are not contained in a longer repeated run."""
    next_lcp = suffixes.selectExpr("rank - 1 AS rank", "lcp AS lcp_below")
    longest = suffixes.join(next_lcp, "rank", "left").withColumn(
        "n", F.greatest("lcp", "lcp_below")
    )
    prev_length = F.lag("n", default=0).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    maximal = longest.withColumn("before", prev_length).where(
        f"n >= {min_lines} AND n >= before"
    )
    starts = maximal.selectExpr(
        *DOC_KEY, "line AS start", "position + n - 1 AS position"
    )
    runs = starts.join(suffixes.selectExpr("position", "line + 1 AS end"), "position")
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "end")))
    return runs.groupBy(*DOC_KEY).agg(sorted_runs.alias("runs"))


def _remaining_text() -> Column:
    """Return the text without its ``spans``, using a per-line mask to keep the work linear."""
    text, runs = F.col("row.text"), F.col("spans")

    def build_mask(run: Column, previous_end: Column) -> Column:
        gap_mask = F.array_repeat(F.lit(False), run["start"] - previous_end)
        return F.concat(
            gap_mask, F.array_repeat(F.lit(True), run["end"] - run["start"])
        )

    previous_ends = F.slice(F.array_prepend(runs["end"], 0), 1, F.size(runs))
    drop_mask = F.flatten(F.zip_with(runs, previous_ends, build_mask))
    lines = F.zip_with(
        _split_lines(text),
        drop_mask,
        lambda line, drop: F.when(drop, None).otherwise(line),
    )
    return F.when(runs.isNull(), text).otherwise(F.array_join(lines, "\n"))
