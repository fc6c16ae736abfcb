"""Check that all public trainers apply radii and shards, and record models are self-contained."""

from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import points_frame, collect_sorted_tuples
from understory import (
    CanopyClusterer,
    RecordModel,
    TrainingSettings,
    train,
    train_records,
)
from understory.cli import main
from understory.from_files import first_lines_by_digest
from understory.sources.folders import read_table

SETTINGS = TrainingSettings(k=6, max_iterations=1, t1=7.0, t2=4.0, num_shards=3)
VECTORS = np.unique(np.random.default_rng(1).integers(0, 120, (300, 2)) / 4, axis=0)


def write_lines(path, vectors=VECTORS, separator="\t"):
    path.write_text("".join(f"{x}{separator}{y}\n" for x, y in vectors))
    return str(path)


def by_estimator(spark, folder):
    clusterer = CanopyClusterer(k=6, maxIter=1, t1=7.0, t2=4.0).setNumShards(3)
    return clusterer.fit(points_frame(spark, VECTORS))


def by_tsv(spark, folder):
    return train(spark, write_lines(folder / "points.tsv"), SETTINGS)


def by_csv(spark, folder):
    return train(
        spark,
        write_lines(folder / "points.csv", separator=","),
        SETTINGS,
        separator=",",
    )


def by_records(spark, folder):
    (folder / "meta.csv").write_text("x,1,0\ny,1,0\n")
    records_path = write_lines(folder / "records.tsv")
    return train_records(
        spark, f"{folder}/meta.csv", records_path, SETTINGS, f"{folder}/out"
    ).clusters


def assert_first_iteration(spark, model, shard_fn):
    """Assert that the first iteration matches brute force with merged canopies.

    Also check that ignoring the radii, the shards or the merge would give different centers.
    """
    priority = F.xxhash64(F.lit(SETTINGS.seed).cast("long"), "features")
    priorities, ids = zip(
        *collect_sorted_tuples(points_frame(spark, VECTORS).select(priority, "id"))
    )
    points = VECTORS[list(ids)]
    shards = list(map(shard_fn, priorities, ids))
    initial_centers = [
        row[1]
        for row in collect_sorted_tuples(model.history(spark).where("iteration = 0"))
    ]

    def compute_centers(rule):
        return brute.kmeans(points, initial_centers, 1, rule)[0].centers.tolist()

    actual = model.clusterCenters()
    assert actual == compute_centers(
        brute.first_shared(brute.assign_merged_canopies(points, shards, 7, 4))
    )
    assert actual != compute_centers(
        brute.first_shared(brute.assign_local_canopies(points, shards, 7, 4))
    )
    assert actual != compute_centers(
        brute.first_shared(brute.assign_canopies(points, 7, 4))
    )
    assert actual != compute_centers(brute.nearest)


@pytest.mark.parametrize("trainer", [by_estimator, by_tsv, by_csv, by_records])
def test_first_iteration_uses_merged_canopies(spark, tmp_path, trainer):
    assert_first_iteration(
        spark, trainer(spark, tmp_path), lambda priority, point_id: priority % 3
    )


def test_sharding_by_column_or_input_file(spark, tmp_path):
    clusterer = CanopyClusterer(k=6, maxIter=1, t1=7.0, t2=4.0, shardCol="part")
    points = points_frame(spark, VECTORS, part=np.arange(len(VECTORS)) % 4)
    for part in range(4):
        write_lines(tmp_path / f"{part}.tsv", VECTORS[part::4])
    file_sharded_model = train(
        spark, str(tmp_path), clusterer.settings(), shard_by_file=True
    )
    for model in (clusterer.fit(points), file_sharded_model):
        assert_first_iteration(spark, model, lambda priority, point_id: point_id % 4)
    with pytest.raises(ValueError, match="not both"):
        clusterer.setNumShards(2).fit(points)
    with pytest.raises(ValueError, match="num_shards"):
        clusterer.setNumShards(0).settings()


def test_unseen_and_missing_levels_preserve_feature_layout(spark, tmp_path):
    (tmp_path / "meta.csv").write_text("city,1,1\nnote,0,0\nage,1,0\nplan,1,1\n")
    (tmp_path / "old.tsv").write_text("delhi\t\t20\nlima\t\t60\n")
    (tmp_path / "new.tsv").write_text(
        "lima\t\t60\naden\t\t20\tpro\n\\N\t\t60\nlima\t\told\n"
    )
    train_path, score_path, output = (
        f"{tmp_path}/{name}" for name in ("old.tsv", "new.tsv", "out")
    )
    main(
        [
            "train-records",
            train_path,
            output,
            "--metadata",
            f"{tmp_path}/meta.csv",
            "--num-shards",
            "2",
        ]
    )
    main(["label-records", score_path, output, "--model", f"{output}/model"])

    labeled = {
        row.line: row for row in read_table(spark, f"{output}/labeled").collect()
    }
    assert {line: (row.distance, row.n_unseen) for line, row in labeled.items()} == {
        "lima\t\t60": (0, 0),
        "aden\t\t20\tpro": (1, 2),
        "\\N\t\t60": (1, 0),
        "lima\t\told": (None, None),
    }
    centers = RecordModel.load(spark, f"{output}/model").clusters.clusterCenters()
    assert centers[labeled["lima\t\t60"].cluster_id] == [0, 1, 60]


def test_initial_centers_by_digest_use_distinct_lines(spark):
    lines = ["1", "2", "2", "3"]
    points = points_frame(spark, list(map(float, lines)), line=lines)
    expected = sorted(set(lines), key=lambda line: md5(line.encode()).hexdigest())
    assert first_lines_by_digest(points, 3).vectors.ravel().tolist() == list(
        map(float, expected)
    )
    with pytest.raises(ValueError, match="from 3 distinct"):
        first_lines_by_digest(points, 4)
