"""Document keys, and helpers that join operator results back to the input rows.

A document table has the columns ``doc_id`` and ``text``, plus any others. These rules apply to
every operator that compares documents with each other:

- A null text is treated as empty.
- A document is identified by its id and text. Rows that share only the id are different documents;
  rows that share both are duplicates of one document, and each receives that document's result.
- Documents are ordered by id, nulls last, and then by a hash of their text.
- Other columns pass through regardless of name, unless a result column of that name replaces them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["id", "tag"]
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(text, F.lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the non-null document key (``id`` and ``tag``) and ``text``."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, nesting all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def with_results(
    docs: DataFrame, results: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace ``columns``, which may reference ``row`` and the left-joined ``results``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return _join_results(docs, results).select(row.alias("row")).select("row.*")


def remove_text_spans(
    docs: DataFrame, spans_df: DataFrame, remaining_text: Column
) -> DataFrame:
    """Replace the text of documents with ``spans`` in ``spans_df``, dropping any left blank."""
    joined = _join_results(docs, spans_df).select(
        "row", "spans", F.explode(F.array(remaining_text)).alias("left")
    )
    filtered = joined.where(F.isnull("spans") | F.col("left").rlike(r"\S"))
    return filtered.select(
        F.col("row").withField("text", F.col("left")).alias("row")
    ).select("row.*")


def _join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the smaller ``results`` with a shuffle hash join to avoid sorting the texts."""
    return select_keyed_rows(docs).join(results.hint("shuffle_hash"), DOC_KEY, "left")


def _key_columns() -> list[Column]:
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [non_null_id.alias("id"), F.xxhash64(text_or_empty()).alias("tag")]
