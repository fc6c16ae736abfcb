"""Cluster centers as a size-checked matrix, the only training state held outside Spark."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from understory.functions.batches import to_matrix, to_vectors
from understory.operators.sizing import max_broadcast_vectors, collect_if_small

NO_CENTER_MESSAGE = "the model has no usable center"


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster ids in ascending order, with one row of ``vectors`` per id."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        if (self.ids[1:] <= self.ids[:-1]).any():
            raise ValueError("cluster numbers must be distinct and ascending")
        if not np.isfinite(self.vectors).all():
            raise ValueError("centers must hold finite numbers only")

    @classmethod
    def numbered(cls, vectors: ArrayLike) -> Centers:
        """Create centers with sequential ids from 0, in input order."""
        matrix = np.asarray(vectors, dtype=np.float64)
        return cls(np.arange(len(matrix), dtype=np.int64), matrix)

    @classmethod
    def if_small(cls, centers: DataFrame, width: int) -> Centers | None:
        """Collect a DataFrame of centers, or return None if it is too large to broadcast."""
        table = collect_if_small(
            centers.select("cluster_id", "center"), max_broadcast_vectors(width)
        )
        if table is None:
            return None
        sorted_table = table.sort_by("cluster_id")
        return cls(
            np.asarray(sorted_table["cluster_id"], np.int64),
            to_matrix(sorted_table["center"], width),
        )

    @classmethod
    def load(cls, centers: DataFrame, width: int) -> Centers:
        """Collect a DataFrame of centers. Raises if it is too large to broadcast."""
        loaded = cls.if_small(centers, width)
        if loaded is None:
            raise ValueError(
                f"this step takes at most {max_broadcast_vectors(width)} centers"
            )
        return loaded

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def moved_to(self, vectors: np.ndarray) -> Centers:
        """Return centers with the same ids and the given vectors."""
        return Centers(self.ids, vectors)

    def required(self) -> Centers:
        """Return ``self``, or raise if there are no centers."""
        if not len(self):
            raise ValueError(NO_CENTER_MESSAGE)
        return self

    def to_table(self, **columns: ArrayLike | pa.Array) -> pa.Table:
        """Return an Arrow table of ``cluster_id``, ``center`` and any extra ``columns``.

        Each extra column is either one value per cluster or a scalar repeated for all clusters.
        """
        extra_columns = {
            name: pa.repeat(values, len(self)) if np.isscalar(values) else values
            for name, values in columns.items()
        }
        return pa.table(
            {"cluster_id": self.ids, "center": to_vectors(self.vectors)} | extra_columns
        )

    def to_frame(
        self, spark: SparkSession, **columns: ArrayLike | pa.Array
    ) -> DataFrame:
        """Return the result of :meth:`to_table` as a DataFrame."""
        return spark.createDataFrame(self.to_table(**columns))


# Scoring accepts either in-memory centers or a DataFrame of centers of any size.
Model = Centers | DataFrame


def load_if_small(model: Model, width: int) -> Model:
    """Return the model as :class:`Centers` if small enough to broadcast, else as a DataFrame."""
    centers = model if isinstance(model, Centers) else Centers.if_small(model, width)
    return model.select("cluster_id", "center") if centers is None else centers


def model_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Return the model as a DataFrame of ``cluster_id`` and ``center``."""
    return model.to_frame(spark) if isinstance(model, Centers) else model


def get_model_width(model: Model) -> int:
    """Return the dimensionality of the centers, or 1 for an empty DataFrame."""
    if isinstance(model, Centers):
        return model.width
    first_row = model.select("center").first()
    return len(first_row.center) if first_row else 1


def required(model: Model) -> Model:
    """Return the model unchanged, or raise if it has no centers."""
    if isinstance(model, Centers):
        return model.required()
    if model.isEmpty():
        raise ValueError(NO_CENTER_MESSAGE)
    return model
