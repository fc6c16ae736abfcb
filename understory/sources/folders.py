"""Versioned output directories with atomic, non-destructive overwrites.

Each write goes to a new version directory under the output path, and the current output is the
latest complete version. A rerun therefore replaces the output atomically, a failed run leaves it
unchanged, and a mistyped path deletes no data. Superseded versions are renamed with a leading
underscore, which Spark, Hive and Arrow ignore, so their readers do not see duplicate rows either.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

VERSION_DIR_PATTERN = re.compile(r"v\d{6}")


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    """Save the output of ``writer`` as a new version of ``path`` and return its directory."""
    return publish_with(spark, writer.save, path)


def publish_with(spark: SparkSession, save_fn: Callable[[str], None], path: str) -> str:
    """Like :func:`publish`, but call ``save_fn`` to write the new version directory."""
    names = list_dir(spark, path)
    versions = [
        int(name[-6:])
        for name in names
        if VERSION_DIR_PATTERN.fullmatch(name.removeprefix("_"))
    ]
    version_dir = f"{path}/v{max(versions, default=0) + 1:06d}"
    save_fn(version_dir)
    fs, success_marker = _get_fs_and_path(spark, f"{version_dir}/_SUCCESS")
    fs.createNewFile(success_marker)
    for old_version in filter(VERSION_DIR_PATTERN.fullmatch, names):
        move(spark, f"{path}/{old_version}", f"{path}/_{old_version}")
    return version_dir


def find_published_dir(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version directory of ``path``, or None if there is none."""
    for version in sorted(
        filter(VERSION_DIR_PATTERN.fullmatch, list_dir(spark, path)), reverse=True
    ):
        fs, success_marker = _get_fs_and_path(spark, f"{path}/{version}/_SUCCESS")
        if fs.exists(success_marker):
            return f"{path}/{version}"
    return None


def require_published_dir(spark: SparkSession, path: str) -> str:
    """Like :func:`find_published_dir`, but raise ``FileNotFoundError`` instead of returning None."""
    version_dir = find_published_dir(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing complete is stored at {path}")
    return version_dir


def write_table(df: DataFrame, path: str) -> str:
    """Write a DataFrame as Parquet using :func:`publish` and return the version directory."""
    return publish(df.sparkSession, df.write.format("parquet"), path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_published_dir(spark, path))


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return a DataFrame that reads from the written files."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as the fully qualified URI Spark resolves it to, for use by other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, dir_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(dir_path) if fs.exists(dir_path) else ()
    return [status.getPath().getName() for status in statuses]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written directory to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for ``path``, so that any cluster storage works."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
