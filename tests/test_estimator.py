"""Tests for the public training APIs: the estimator, the file-based entry points and the CLI."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests import brute_force as brute
from tests.support import make_blobs, points_frame, collect_sorted_tuples
from understory import (
    CanopyClusterer,
    Centers,
    ClusterModel,
    TrainingSettings,
    quick_train,
    train,
)
from understory.cli import main
from understory.sources.folders import read_table


def test_settings_defaults_and_setters():
    clusterer = CanopyClusterer()
    assert clusterer.settings() == TrainingSettings(2, 10, 1e-4, 42, 0.0, 0.0)
    clusterer.setK(3).setMaxIter(5).setEpsilon(0.5).setSeed(-7).setT1(4).setT2(1)
    assert clusterer.settings() == TrainingSettings(3, 5, 0.5, -7, 4.0, 1.0)


@pytest.mark.parametrize(
    "bad",
    [{"k": 0}, {"max_iterations": -1}, {"epsilon": np.nan}, {"t2": 1.0}, {"t1": -1.0}],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        TrainingSettings(**bad)


def test_quick_train_validates_radii_before_reading_input():
    with pytest.raises(ValueError, match="t1 > t2"):
        quick_train(None, "nowhere", 3, 0.0, 0.0)


def test_fit_is_deterministic_per_seed_regardless_of_partitioning(spark):
    points = points_frame(spark, make_blobs(12, 400, 3))
    clusterer = CanopyClusterer(k=4, t1=6, t2=3, maxIter=2)
    centers = clusterer.fit(points).clusterCenters()
    assert clusterer.fit(points.repartition(5)).clusterCenters() == centers
    assert clusterer.setSeed(1).fit(points).clusterCenters() != centers


def test_pipeline_model_save_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(0, 0), (1, 0), (9, 9), (9, 8)], "x int, y int")
    clusterer = CanopyClusterer(
        t1=4, t2=2, assignment="nearest_shared", featuresCol="v"
    )
    stages = [VectorAssembler(inputCols=["x", "y"], outputCol="v"), clusterer]
    Pipeline(stages=stages).fit(df).save(f"{tmp_path}/saved")
    loaded = PipelineModel.load(f"{tmp_path}/saved")
    assert sorted(loaded.stages[1].clusterCenters()) == [[0.5, 0], [9, 8.5]]
    labels = [
        label for *_, label in collect_sorted_tuples(loaded.transform(df).drop("v"))
    ]
    assert labels in ([0, 0, 1, 1], [1, 1, 0, 0])


def test_model_predictions_and_cost_use_nearest_center(spark):
    vectors = make_blobs(13, 100, 2)
    model = ClusterModel(Centers.numbered(vectors[:3]))
    cost = model.computeCost(points_frame(spark, vectors))
    assert cost == pytest.approx(brute.squared_cost(vectors, vectors[:3]))
    labeled = model.transform(points_frame(spark, [vectors[0], [np.nan, 1], [1]]))
    assert collect_sorted_tuples(labeled.select("id", "prediction")) == [
        (0, 0),
        (1, None),
        (2, None),
    ]


def test_training_fails_on_invalid_vectors_or_too_few_points(spark, tmp_path):
    with pytest.raises(Exception, match="wrong_width"):
        CanopyClusterer().fit(points_frame(spark, [[1, 2], [3, 4], [5]]))
    (tmp_path / "two.tsv").write_text("1\t2\n1\t2\n")
    with pytest.raises(ValueError, match="from 2 points"):
        train(spark, str(tmp_path), TrainingSettings(k=3))


def test_cli_trains_scores_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    (tmp_path / "points.csv").write_text("x,y\n0,0\n1,0\n9,9\n9,8\n")
    io_args = [f"{tmp_path}/points.csv", f"{tmp_path}/out", "--separator", ","]
    main(["train", *io_args, "--k", "2"])
    assert sorted(capsys.readouterr().out.splitlines()) == ["[0.5, 0.0]", "[9.0, 8.5]"]
    main(["score", *io_args, "--model", f"{tmp_path}/out/model"])
    assert read_table(spark, f"{tmp_path}/out/labeled").count() == 4
    main(["run", "store_centroids", data_dir, f"{tmp_path}/job"])
    assert not read_table(spark, f"{tmp_path}/job/result").isEmpty()
    main(["jobs"])
    assert "canopy_members: " in capsys.readouterr().out
