"""End-to-end canopy k-means training jobs."""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.estimator import CanopyClusterer, ClusterModel
from understory.from_files import (
    first_lines_by_digest,
    quick_train,
    train,
    train_all,
    train_records,
)
from understory.functions.vectors import explode_coordinates
from understory.operators.assignment import FirstSharedCanopyRule
from understory.operators.canopies import with_canopy_ids
from understory.operators.centers import Centers, model_to_dataframe
from understory.operators.features import quarantine_invalid_vectors
from understory.operators.kmeans import AnyKMeansRun, KMeansRun, fit
from understory.operators.nearest import with_nearest_center
from understory.operators.requests import train_requests
from understory.operators.resumable import ResumableTraining
from understory.operators.training import train_keyed
from understory.plans.common import ACCOUNT_RADII, explode_final_centers
from understory.record_model import RecordModel
from understory.settings import DEFAULT_SEED, QUICK_ITERATIONS, Radii, TrainingSettings
from understory.sources.attributes import write_metadata_file
from understory.sources.folders import (
    publish,
    publish_with,
    write_and_read_back,
    write_table,
)
from understory.sources.models import save_centers
from understory.sources.tables import CSV_WIDTH, POINT_WIDTH, TSV_WIDTH, Tables
from understory.sources.text_points import COMMA, TAB, write_line_files
from understory.workspace import checkpoint, resolve_output_dir

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")
USER_RADII = Radii(10.5, 7.5)
USER_SEGMENTS = 3
SHARD_COUNTS = (1, 4, 16)
# Index of the customer acquisition channel field in a profile record.
CHANNEL_FIELD = 10


def train_tsv_example(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quickstart example: train three clusters on TSV files, specifying only k and the radii."""
    output_dir = resolve_output_dir(spark, output)
    files = write_line_files(
        Tables(spark, data_dir).raw("tsv_lines"), f"{output_dir}/files"
    )
    read_options = {"width": TSV_WIDTH, "quarantine": f"{output_dir}/quarantine"}
    model = quick_train(spark, files, k=3, t1=50.0, t2=1.0, **read_options)
    return _save_model_and_get_history(spark, model, f"{output_dir}/model")


def train_tsv_all_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on TSV files with explicit settings, and report cost and convergence."""
    output_dir = resolve_output_dir(spark, output)
    settings = TrainingSettings(
        k=5, max_iterations=10, epsilon=1e-4, seed=42, t1=30.0, t2=20.0
    )
    files = write_line_files(
        Tables(spark, data_dir).raw("tsv_lines"), f"{output_dir}/files"
    )
    model = train(
        spark, files, settings, width=TSV_WIDTH, quarantine=f"{output_dir}/quarantine"
    )
    return _save_model_and_get_history(
        spark, model, f"{output_dir}/model", "cost", "shift"
    )


def train_tsv_default_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on TSV files with the estimator's defaults: two clusters and no canopies."""
    output_dir = resolve_output_dir(spark, output)
    settings = CanopyClusterer().settings()
    files = write_line_files(
        Tables(spark, data_dir).raw("tsv_lines"), f"{output_dir}/files"
    )
    model = train(
        spark, files, settings, width=TSV_WIDTH, quarantine=f"{output_dir}/quarantine"
    )
    return _save_model_and_get_history(spark, model, f"{output_dir}/model")


def train_csv_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a coarse and a fine model on CSV point files, reading the input only once."""
    output_dir = resolve_output_dir(spark, output)
    settings_list = [
        TrainingSettings.quick(2, 30.0, 20.0),
        TrainingSettings.quick(3, 7.0, 3.0),
    ]
    files = write_line_files(
        Tables(spark, data_dir).raw("csv_lines"), f"{output_dir}/files"
    )
    read_options = {
        "separator": COMMA,
        "width": CSV_WIDTH,
        "quarantine": f"{output_dir}/quarantine",
    }

    def save_and_report(model: ClusterModel) -> DataFrame:
        history = _save_model_and_get_history(
            spark, model, f"{output_dir}/model-{model.k}"
        )
        return history.select(F.lit(model.k).alias("k"), "*")

    coarse, fine = map(
        save_and_report, train_all(spark, files, settings_list, **read_options)
    )
    return coarse.unionByName(fine)


def train_profiles_from_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment customer profiles on the numeric and categorical attributes flagged in metadata."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    settings = TrainingSettings.quick(k=5, t1=30.0, t2=20.0)
    metadata = write_metadata_file(
        tables.raw("attribute_lines"), f"{output_dir}/metadata"
    )
    profiles = tables.raw("profile_lines")
    model = train_records(spark, metadata, profiles, settings, output_dir)
    history = model.clusters.history(spark).select("*", explode_coordinates("center"))
    joined = history.join(model.layout.dimensions(spark), "dim")
    return joined.select("iteration", "cluster_id", "attribute", "level", "value", "n")


def label_new_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on files of non-reseller profiles, then label the resellers with the saved model."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    profiles = tables.raw("profile_lines")
    is_reseller = F.get(F.split("line", TAB), CHANNEL_FIELD).eqNullSafe("reseller")
    training_profiles = profiles.where(~is_reseller).select("line")
    files = publish(
        spark, training_profiles.write.format("text"), f"{output_dir}/files"
    )
    metadata = write_metadata_file(
        tables.raw("attribute_lines"), f"{output_dir}/metadata"
    )
    train_records(
        spark, metadata, files, TrainingSettings(k=5), output_dir, first_lines_by_digest
    )

    labeled = RecordModel.load(spark, f"{output_dir}/model").label(
        profiles.where(is_reseller)
    )
    return write_and_read_back(labeled, f"{output_dir}/labeled").drop("line")


def train_points_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save an account model initialized from ``start``, with canopies per export batch."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    settings = TrainingSettings(t1=ACCOUNT_RADII.t1, t2=ACCOUNT_RADII.t2)
    valid_points = quarantine_invalid_vectors(
        tables.raw("points"), POINT_WIDTH, f"{output_dir}/quarantine"
    )
    points = valid_points.withColumnRenamed("point_id", "id")
    (run,) = train_keyed(
        points, tables.model("start"), [settings], POINT_WIDTH, shard="batch_id"
    )
    save_centers(spark, run.centers, f"{output_dir}/model")
    return explode_final_centers(spark, run)


def train_with_chosen_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train from the ``start`` model with 1, 4 and 16 shards to show the effect of shard count."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    base_params = {"max_iterations": QUICK_ITERATIONS, **asdict(ACCOUNT_RADII)}
    settings_list = [
        TrainingSettings(**base_params, num_shards=count) for count in SHARD_COUNTS
    ]

    def save_and_report(num_shards: int, run: AnyKMeansRun) -> DataFrame:
        num_shards_col = F.lit(num_shards).alias("num_shards")
        model = model_to_dataframe(spark, run.centers).select("*", num_shards_col)
        save_centers(spark, model, f"{output_dir}/model-{num_shards}")
        num_canopies_col = (
            F.lit(run.rule.leaders.count()).cast("long").alias("n_canopies")
        )
        history = (
            run.history(spark)
            .where("iteration > 0")
            .select("*", explode_coordinates("center"))
        )
        return history.select(
            num_shards_col,
            "iteration",
            "cluster_id",
            "dim",
            "value",
            "n",
            num_canopies_col,
        )

    runs = train_keyed(
        tables.points(), tables.model("start"), settings_list, POINT_WIDTH
    )
    return reduce(DataFrame.unionByName, map(save_and_report, SHARD_COUNTS, runs))


def train_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop training and resume from a checkpoint; the history matches an uninterrupted run."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    initial_centers = tables.start("start")
    ResumableTraining(spark, output_dir, initial_centers, ACCOUNT_RADII).train(
        tables.points(), stop_after=2
    )
    resumed = ResumableTraining(spark, output_dir, initial_centers, ACCOUNT_RADII)
    resumed.train(tables.points())
    return resumed.history.read().select(
        "iteration", "cluster_id", "n", "cost", "moved"
    )


def train_requested_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model for each valid request; store models and rejection reasons by ``run_id``."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    requests = tables.raw("run_requests").withColumnRenamed("random_state", "seed")
    points = tables.points("batch_id AS shard")
    results = train_requests(requests, points, POINT_WIDTH, f"{output_dir}/models")
    rejected = results.where("NOT accepted").select("run_id", "refusal")
    write_table(rejected.coalesce(1), f"{output_dir}/refused")
    return results.drop("refusal")


def fit_and_label_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit eight clusters with the ``pyspark.ml`` estimator and label accounts with the saved model.

    Returns one row per account. Accounts with an invalid vector have a null ``cluster_id``.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    clusterer = CanopyClusterer(k=8, t1=ACCOUNT_RADII.t1, t2=ACCOUNT_RADII.t2)
    model_path = publish_with(
        spark, clusterer.fit(tables.points()).save, f"{output_dir}/model"
    )
    labeled = ClusterModel.load(model_path).transform(tables.raw("points"))
    return labeled.selectExpr("point_id", "prediction AS cluster_id")


def segment_event_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment users by their count of each event type, and store each user's segment.

    Canopy order and initial centers are derived from MD5 hashes so any engine can reproduce them.
    """
    events = Tables(spark, data_dir).raw("events").dropna(subset="user_id")
    counts = F.array(
        *(F.count_if(F.col("event_type") == event_type) for event_type in EVENT_TYPES)
    )
    users = events.groupBy("user_id").agg(
        counts.cast("array<double>").alias("features")
    )
    users = checkpoint(users.withColumn("id", _hash_user_id("canopy")))
    width = len(EVENT_TYPES)

    seed_users = users.orderBy(_hash_user_id("init")).take(USER_SEGMENTS)
    if len(seed_users) < USER_SEGMENTS:
        raise ValueError(
            f"cannot form {USER_SEGMENTS} segments from {len(seed_users)} users"
        )
    initial_centers = Centers.numbered([user.features for user in seed_users])
    run = KMeansRun(initial_centers, QUICK_ITERATIONS, rule=FirstSharedCanopyRule())
    fit(with_canopy_ids(users, USER_RADII, width), [run])

    labeled = with_nearest_center(users, run.centers, width).select(
        "user_id", "cluster_id"
    )
    segments = write_and_read_back(
        labeled, f"{resolve_output_dir(spark, output)}/segments"
    )
    sizes = segments.groupBy("cluster_id").agg(F.count("*").alias("n"))
    exploded_center = F.explode(F.map_from_arrays(F.lit(list(EVENT_TYPES)), "center"))
    centers_with_sizes = (
        run.centers.to_frame(spark).join(sizes, "cluster_id", "left").fillna(0)
    )
    return centers_with_sizes.select(
        "cluster_id", exploded_center.alias("event_type", "value"), "n"
    )


def _hash_user_id(salt: str) -> Column:
    return F.md5(
        F.concat(F.lit(f"{salt}:{DEFAULT_SEED}:"), F.col("user_id").cast("string"))
    )


def _save_model_and_get_history(
    spark: SparkSession, model: ClusterModel, path: str, *more: str
) -> DataFrame:
    """Save the final centers and return each iteration's centers and sizes in long format."""
    save_centers(spark, model.centers, path)
    return model.history(spark).select(
        "iteration", "cluster_id", explode_coordinates("center"), "n", *more
    )
