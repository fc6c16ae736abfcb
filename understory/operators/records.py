"""Convert raw delimited records to feature vectors using their attribute metadata."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.functions.text import field_value, is_decimal, string_literal
from understory.functions.vectors import array_of
from understory.operators.categoricals import MAX_LEVELS, collect_levels, count_levels
from understory.operators.features import quarantine_invalid_rows
from understory.sources.attributes import Attribute

DIMENSION_SCHEMA = "dim int, attribute string, position long, level string"


class FeatureLayout(NamedTuple):
    """Feature vector layout: one dimension per numeric attribute and one per categorical level.

    Its expressions read the ``fields`` column produced by :func:`split_fields`.
    """

    levels: Mapping[Attribute, Sequence[str]]

    @property
    def width(self) -> int:
        return sum(
            len(levels) if attr.categorical else 1
            for attr, levels in self.levels.items()
        )

    def dimensions(self, spark: SparkSession) -> DataFrame:
        """Return the ``attribute``, ``position`` and ``level`` that each ``dim`` represents."""
        rows = [
            (attr.name, attr.position, level)
            for attr, levels in self.levels.items()
            for level in (levels if attr.categorical else [""])
        ]
        return small_frame(
            spark, [(dim, *row) for dim, row in enumerate(rows)], DIMENSION_SCHEMA
        )

    def features(self) -> Column:
        """Build the feature vector column. Missing or unseen levels are encoded as zeros."""
        array_exprs = [
            (
                _one_hot_sql(_field_sql(attr), levels)
                if attr.categorical
                else _numeric_sql(_field_sql(attr))
            )
            for attr, levels in self.levels.items()
        ]
        return F.expr(f"concat({', '.join([*array_exprs, 'array()::array<double>'])})")

    def fault(self) -> Column:
        """Return the name of the first numeric attribute that is missing or invalid, or null."""
        error_exprs = [
            f"if({is_decimal(_field_sql(attr))}, NULL, {string_literal(attr.name)})"
            for attr in self.levels
            if not attr.categorical
        ]
        return F.expr(f"coalesce({', '.join([*error_exprs, 'string(NULL)'])})")

    def unseen(self) -> Column:
        """Count the categorical attributes whose value is not one of their known levels."""
        unseen_flags = [
            f"int(array_contains({_listed(levels)}, {_field_sql(attr)}) IS FALSE)"
            for attr, levels in self.levels.items()
            if attr.categorical
        ]
        return F.expr(" + ".join(["0", *unseen_flags]))


class RecordVectors(NamedTuple):
    """Feature vectors and the layout that describes their dimensions."""

    points: DataFrame
    layout: FeatureLayout


def split_fields(attributes: Iterable[Attribute]) -> Column:
    """Split ``line`` on tabs into ``fields``, leaving unused trailing fields unsplit."""
    split_limit = max((attribute.position for attribute in attributes), default=0) + 2
    # The single-element explode stops the optimizer from repeating the split for each attribute.
    return F.explode(F.array(F.split("line", "\t", split_limit))).alias("fields")


class TsvRecords:
    """Tab-separated ``line`` records, identified by ``key`` and parsed into the given attributes."""

    def __init__(
        self, lines: DataFrame, key: str, attributes: Sequence[Attribute]
    ) -> None:
        self.key = key
        self.attributes = attributes
        self._rows = lines.select(key, split_fields(attributes))

    def named_columns(self) -> DataFrame:
        """Return the key and one string column per attribute, in position order.

        Table formats are case-insensitive, so names that differ only in case are suffixed with
        their position.
        """
        name_counts = Counter(
            [self.key.lower(), *(attr.name.lower() for attr in self.attributes)]
        )
        columns = []
        for attr in self.attributes:
            name = (
                attr.name
                if name_counts[attr.name.lower()] == 1
                else f"{attr.name}_{attr.position}"
            )
            columns.append(F.expr(_field_sql(attr)).alias(name))
        return self._rows.select(self.key, *columns)

    def attribute_rows(self) -> DataFrame:
        """Unpivot to one row per record and attribute, with the field's ``raw_value``."""
        structs = array_of(
            f"struct({string_literal(attr.name)}, {attr.position}, {attr.categorical}, {value_sql})"
            for attr, value_sql in zip(
                self.attributes, map(_field_sql, self.attributes)
            )
        )
        schema = "attribute: string, position: bigint, categorical: boolean, raw_value: string"
        return self._rows.select(
            self.key, F.inline(structs.cast(f"array<struct<{schema}>>"))
        )

    def levels(self) -> DataFrame:
        """Return the levels of the categorical attributes across all records."""
        categorical = (attr for attr in self.attributes if attr.categorical)
        return count_levels(
            self._rows, {attr.name: F.expr(_field_sql(attr)) for attr in categorical}
        )

    def vectors(
        self, quarantine: str | None = None, max_levels: int = MAX_LEVELS
    ) -> RecordVectors:
        """Build feature vectors in position order, one-hot encoding the categorical attributes.

        Records with a missing or invalid numeric value are written to ``quarantine``, with the
        first invalid attribute as the reason. Without a quarantine, they fail the job. Exceeding
        ``max_levels`` also fails the job.
        """
        levels_by_name = defaultdict(list)
        for attribute, level, _ in collect_levels(self.levels(), max_levels):
            levels_by_name[attribute].append(level)
        layout = FeatureLayout(
            {attr: levels_by_name[attr.name] for attr in self.attributes}
        )
        valid_df = quarantine_invalid_rows(self._rows, layout.fault(), quarantine)
        return RecordVectors(
            valid_df.select(self.key, layout.features().alias("features")), layout
        )


def _field_sql(attribute: Attribute) -> str:
    return field_value(f"get(fields, {attribute.position})")


def _numeric_sql(value_sql: str) -> str:
    return f"array(try_cast({value_sql} AS double))"


def _listed(levels: Sequence[str]) -> str:
    return f"array({', '.join(map(string_literal, levels))})::array<string>"


def _one_hot_sql(value_sql: str, levels: Sequence[str]) -> str:
    """Return SQL that one-hot encodes a value by slicing a constant array containing a single 1.

    This keeps the generated code short for any vocabulary size.
    """
    size = len(levels)
    position = f"int(coalesce(array_position({_listed(levels)}, {value_sql}), 0))"
    zeros = f"array_repeat(0D, {size})"
    return (
        f"slice(concat({zeros}, array(1D), {zeros}), {size + 2} - {position}, {size})"
    )
