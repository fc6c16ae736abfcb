"""One-hot encoding: one 0/1 indicator for each distinct value of a categorical column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from understory.operators.sizing import collect_bounded
from understory.operators.skew import lookup_join, with_rank
from understory.session import CASE_SENSITIVE_CONFIG_KEY

# Every level becomes a column or a dimension. A much higher cardinality usually means that an id
# column was passed by mistake.
MAX_LEVELS = 10_000


class ColumnNameCollisionError(ValueError):
    """Raised when an indicator's name collides with another indicator or an existing column."""

    def __init__(self, collisions: Mapping[str, Sequence[str]]) -> None:
        super().__init__(f"column names clash: {collisions}")
        self.clashes = collisions


class Level(NamedTuple):
    """One value of a categorical attribute, and the name of its indicator column."""

    attribute: str
    level: str
    column_name: str


def count_levels(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Return ``attribute``, ``level``, count ``n`` and ``column_name`` for each non-null value.

    Values are compared exactly. The column name joins the attribute and level with an underscore,
    and replaces spaces in the level with underscores.
    """
    values = df.select(_unpivot(attributes)).dropna()
    levels = values.groupBy("attribute", F.col("value").alias("level")).agg(
        F.count("*").alias("n")
    )
    column_name = F.concat_ws("_", "attribute", F.translate("level", " ", "_"))
    return levels.withColumn("column_name", column_name)


def describe_levels(levels: DataFrame) -> DataFrame:
    """Add a zero-based ``level_index`` in code point order, and flag duplicate names as ``clash``."""
    ranked = with_rank(levels, "attribute", ["level"], "level_index")
    return ranked.withColumns(
        {
            "level_index": (F.col("level_index") - 1).cast("int"),
            "clash": F.count("*").over(Window.partitionBy("column_name")) > 1,
        }
    )


def collect_levels(levels: DataFrame, max_levels: int = MAX_LEVELS) -> list[Level]:
    """Collect the levels in sorted order. Raises if there are more than ``max_levels``."""
    table = collect_bounded(
        levels.select(*Level._fields), max_levels, "levels (see max_levels)"
    )
    return sorted(Level(**row) for row in table.to_pylist())


def with_indicator_columns(
    df: DataFrame, attributes: Mapping[str, Column], levels: Sequence[Level]
) -> DataFrame:
    """Add one indicator column per level. Null and unseen values are encoded as all zeros.

    Raises :class:`ColumnNameCollisionError` if names collide with each other or with an existing
    column. Names that differ only in case also collide, unless ``df`` belongs to a session from
    :func:`understory.session.create_case_sensitive_session`.
    """
    sources_by_name = defaultdict(list)
    case_sensitive = (
        df.sparkSession.conf.get(CASE_SENSITIVE_CONFIG_KEY).lower() == "true"
    )
    level_sources = [
        (name, f"{attribute}={level!r}") for attribute, level, name in levels
    ]
    for name, source in [*zip(df.columns, df.columns), *level_sources]:
        sources_by_name[name if case_sensitive else name.lower()].append(source)
    if collisions := {
        name: sources for name, sources in sources_by_name.items() if len(sources) > 1
    }:
        raise ColumnNameCollisionError(collisions)
    indicators = (
        attributes[attribute].cast("string").eqNullSafe(level).cast("int").alias(name)
        for attribute, level, name in levels
    )
    return df.select("*", *indicators)


def build_indicator_rows(
    df: DataFrame, key: str, attributes: Mapping[str, Column], levels: DataFrame
) -> DataFrame:
    """Return indicators in long format, one row per ``key`` and level, for any number of levels."""
    joined = lookup_join(df.select(key, _unpivot(attributes)), levels, ["attribute"])
    indicator = F.col("value").eqNullSafe(F.col("level")).cast("int")
    return joined.select(key, *Level._fields, indicator.alias("indicator"))


def _unpivot(attributes: Mapping[str, Column]) -> Column:
    entries = (
        F.struct(F.lit(name), value.cast("string"))
        for name, value in attributes.items()
    )
    return F.inline(
        F.array(*entries).cast("array<struct<attribute: string, value: string>>")
    )
