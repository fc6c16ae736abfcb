"""Entry points that train models directly from files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.estimator import ClusterModel
from understory.operators.categoricals import MAX_LEVELS
from understory.operators.centers import Centers
from understory.operators.records import TsvRecords
from understory.operators.training import (
    prepare_training_points,
    train_runs,
    train_vectors,
)
from understory.record_model import RecordModel
from understory.settings import TrainingSettings
from understory.sources.attributes import (
    collect_flagged_attributes,
    get_malformed_lines,
    read_metadata_lines,
)
from understory.sources.folders import write_table
from understory.sources.text_points import TAB, infer_width, read_lines, read_points


def train_all(
    spark: SparkSession,
    path: str,
    wanted: Sequence[TrainingSettings],
    *,
    separator: str = TAB,
    width: int | None = None,
    quarantine: str | None = None,
    shard_by_file: bool = False,
) -> list[ClusterModel]:
    """Train one model per entry in ``wanted`` on a file, directory or glob of delimited numbers.

    Passing ``width`` avoids an extra scan of the files. Invalid lines are written to the
    ``quarantine`` table, or fail the job if it is not set. The job also fails if there are fewer
    than k points. With ``shard_by_file``, each file is one shard, overriding ``num_shards``.
    """
    width = width or infer_width(spark, path, separator)
    points = read_points(spark, path, width, separator, quarantine)
    runs = train_vectors(
        points, wanted, width, shard="source" if shard_by_file else None
    )
    return [ClusterModel.from_run(run) for run in runs]


def train(
    spark: SparkSession,
    path: str,
    settings: TrainingSettings | None = None,
    **read_options: object,
) -> ClusterModel:
    """Train a single model from files. ``read_options`` are passed to :func:`train_all`."""
    return train_all(spark, path, [settings or TrainingSettings()], **read_options)[0]


def quick_train(
    spark: SparkSession,
    path: str,
    k: int,
    t1: float,
    t2: float,
    num_shards: int = 1,
    **read_options: object,
) -> ClusterModel:
    """Run :func:`train` for at most four iterations. Rejects ``t1 <= t2`` before reading data."""
    return train(
        spark, path, TrainingSettings.quick(k, t1, t2, num_shards), **read_options
    )


def train_records(
    spark: SparkSession,
    metadata_path: str,
    records: DataFrame | str,
    settings: TrainingSettings,
    output_dir: str,
    init_centers: Callable[[DataFrame, int], Centers] | None = None,
    max_levels: int = MAX_LEVELS,
) -> RecordModel:
    """Train on mixed-type records described by a metadata file, and save the model.

    ``records`` is a file, directory or glob of TSV lines, or a DataFrame with a ``line`` column.
    The model, malformed metadata lines and quarantined records are written under ``output_dir``.
    Initial centers are sampled using the seed, unless ``init_centers`` is given to select k of
    them from the ``line`` and ``features`` columns. Each categorical value adds a dimension, and
    the job fails if there are more than ``max_levels`` of them.
    """
    metadata = read_metadata_lines(spark, metadata_path)
    write_table(get_malformed_lines(metadata), f"{output_dir}/malformed_metadata")
    lines = read_lines(spark, records) if isinstance(records, str) else records
    parsed = TsvRecords(lines, "line", collect_flagged_attributes(metadata))
    points, layout = parsed.vectors(f"{output_dir}/quarantine", max_levels)
    if not layout.width:
        raise ValueError(f"{metadata_path} flags nothing to cluster by")
    if init_centers:
        run_config = settings, init_centers(points, settings.k)
        training_points = prepare_training_points(points, settings.seed, layout.width)
        (run,) = train_runs(training_points, [run_config], layout.width)
    else:
        (run,) = train_vectors(points, [settings], layout.width)
    model = RecordModel(spark, layout, ClusterModel.from_run(run))
    model.save(f"{output_dir}/model")
    return model


def first_lines_by_digest(points: DataFrame, k: int) -> Centers:
    """Initialize centers from the first ``k`` distinct lines, ordered by MD5 hash.

    This ordering is reproducible in any engine.
    """
    first_rows = points.select("line").distinct().orderBy(F.md5("line"), "line").take(k)
    if len(first_rows) < k:
        raise ValueError(
            f"cannot start {k} centers from {len(first_rows)} distinct usable lines"
        )
    selected_df = points.where(F.col("line").isin([row.line for row in first_rows]))
    features_by_line = dict(selected_df.select("line", "features").distinct().collect())
    return Centers.numbered([features_by_line[row.line] for row in first_rows])
