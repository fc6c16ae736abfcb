"""Test helpers for building small DataFrames, reading tables without Spark, and comparing rows."""

import math
import re
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def points_frame(spark, vectors, **columns):
    """Build a DataFrame of points with ids from 0, shuffled across a few partitions. Scalars become 1-D vectors."""
    features = pa.array(
        [np.atleast_1d(vector).tolist() for vector in vectors], pa.list_(pa.float64())
    )
    table = pa.table({"id": np.arange(len(vectors)), "features": features} | columns)
    shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
    return spark.createDataFrame(shuffled).coalesce(3)


def centers_frame(spark, vectors, id_col="cluster_id"):
    return points_frame(spark, vectors).toDF(id_col, "center")


def make_blobs(seed, size, n_dims, spread=12.0):
    """Generate Gaussian blobs on a 0.25 grid so ties are common. About a third of the rows are identical."""
    rng = np.random.default_rng(seed)
    blob_centers = rng.uniform(-spread, spread, (12, n_dims))
    vectors = (
        np.rint(4 * (rng.choice(blob_centers, size) + rng.normal(size=(size, n_dims))))
        / 4
    )
    vectors[rng.random(size) < 1 / 3] = vectors[size // 2]
    return vectors


def collect_sorted_tuples(df):
    return sorted(tuple(row) for row in df.collect())


def read_latest_output(path):
    """Read the latest version of a job's output table."""
    return pq.read_table(max(path.iterdir()))


def assert_same_rows(actual, expected):
    """Compare two lists of dictionaries in any order, allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row):
    exact_values = [
        repr(_strip_timezone(value))
        for value in row.values()
        if not isinstance(value, float | list)
    ]
    return exact_values, [
        value for value in row.values() if isinstance(value, float | list)
    ]


def _is_close(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return _strip_timezone(actual) == _strip_timezone(wanted)


def center_rows(ids, centers, **columns):
    """Build model rows in the long format that jobs return. Each extra column is a scalar or one value per cluster."""
    cluster_columns = {
        name: np.broadcast_to(values, len(ids)).tolist()
        for name, values in columns.items()
    }
    return [
        {"cluster_id": cluster_id, "dim": dim, "value": value}
        | {name: values[i] for name, values in cluster_columns.items()}
        for i, cluster_id in enumerate(ids)
        for dim, value in enumerate(centers[i].tolist())
    ]


def centers_from_rows(rows):
    """Convert one model's long-format rows to a matrix of centers."""
    sorted_rows = sorted(rows, key=lambda row: (row["cluster_id"], row["dim"]))
    return np.array([row["value"] for row in sorted_rows]).reshape(
        -1, sorted_rows[-1]["dim"] + 1
    )


def where(rows, **wanted):
    """Filter rows by the given column values and drop those columns."""
    matching_rows = (
        row for row in rows if all(row[name] == value for name, value in wanted.items())
    )
    return [
        {name: value for name, value in row.items() if name not in wanted}
        for row in matching_rows
    ]


class VectorTable(NamedTuple):
    ids: list
    matrix: np.ndarray
    rows: list


class TableFolder:
    """Reads a directory of Parquet tables with PyArrow."""

    def __init__(self, folder):
        self.folder = folder
        self.points = self.vectors("points", "point_id", "features", 8)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def vectors(self, name, key_col, vector_col, n_dims, **wanted):
        """Return the rows of a table that have valid vectors, deduplicated and sorted by key."""
        valid_by_key = {
            row[key_col]: row
            for row in where(self.rows(name), **wanted)
            if len(row[vector_col] or ()) == n_dims
            and all(x is not None and math.isfinite(x) for x in row[vector_col])
        }
        rows = [valid_by_key[key] for key in sorted(valid_by_key)]
        matrix = np.array([row[vector_col] for row in rows]).reshape(len(rows), n_dims)
        return VectorTable(sorted(valid_by_key), matrix, rows)

    def model(self, name):
        return self.vectors("centers", "cluster_id", "center", 8, model_name=name)

    def readings(self):
        return self.vectors("point_feed", "reading_id", "features", 8)

    def text_points(self, name, separator, n_dims):
        split_lines = (
            row["line"].rstrip(separator).split(separator) for row in self.rows(name)
        )
        numeric_lines = [
            fields
            for fields in split_lines
            if all(map(DECIMAL_PATTERN.fullmatch, fields))
        ]
        matrix = np.array(
            [
                list(map(float, fields))
                for fields in numeric_lines
                if len(fields) == n_dims
            ]
        )
        return matrix[np.isfinite(matrix).all(axis=1)]
