"""Test that streaming results are unaffected by batch boundaries, arrival order, redelivery or crashes."""

import itertools
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as brute
from tests.support import points_frame, collect_sorted_tuples
from understory.functions.batches import small_frame
from understory.operators.centers import Centers
from understory.settings import Radii
from understory.sources.incremental import IncrementalTable
from understory.sources.tables import SCHEMAS
from understory.streaming.current_clusters import ClusterUpsertJob
from understory.streaming.daily_kmeans import DailyKMeans
from understory.streaming.ingest import PointIngestJob
from understory.streaming.job import reading_stream
from understory.streaming.replay import replay_files, replay_readings
from understory.streaming.retraining import DriftRetrainingJob, match_cluster_ids
from understory.streaming.scoring import (
    ClusterChangeDetector,
    DailyClusterStatsJob,
    ReadingScorer,
)

CENTERS = Centers.numbered([[0], [10]])
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def make_reading(reading_id, value, observed_hour=0, received_hour=None, account=1):
    """Build a one-dimensional reading, with times given as hour offsets from ``START_TIME``."""
    hours = (observed_hour, observed_hour if received_hour is None else received_hour)
    return (
        reading_id,
        account,
        *(START_TIME + timedelta(hours=hour) for hour in hours),
        [float(value)],
    )


def make_feed_df(spark, readings):
    return small_frame(spark, readings, SCHEMAS["point_feed"]).coalesce(1)


def test_incremental_table_commits_are_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return IncrementalTable(spark, str(tmp_path), "id long", fan_in=2)

    for batch_id in (0, 1, 1, 2, 0, 3, 4, 5, 6):
        open_table().commit(batch_id, spark.range(batch_id, batch_id + 1))
    assert open_table().parts() == [(1, 6, 6), (2, 4, 5), (4, 0, 3)]
    assert collect_sorted_tuples(open_table().read()) == collect_sorted_tuples(
        spark.range(7)
    )
    assert collect_sorted_tuples(open_table().read(before=3)) == collect_sorted_tuples(
        spark.range(3)
    )

    open_table().commit(7, spark.range(70, 71))
    next(tmp_path.glob("*_to_7/*/_SUCCESS")).unlink()
    assert collect_sorted_tuples(open_table().read()) == collect_sorted_tuples(
        spark.range(7)
    )
    open_table().commit(7, spark.range(7, 8))
    assert collect_sorted_tuples(open_table().read()) == collect_sorted_tuples(
        spark.range(8)
    )


def test_scorer_deduplicates_readings_regardless_of_lateness(spark, tmp_path):
    job = ReadingScorer(spark, str(tmp_path), CENTERS, width=1)
    duplicate = make_reading(1, 2)
    invalid = make_reading(3, np.nan)
    late = make_reading(4, 5, -900)
    batches = [
        [duplicate, duplicate],
        [make_reading(2, 9, 900), invalid, invalid],
        [],
        [duplicate, late, invalid],
    ]
    for batch_id in (0, 1, 1, 2, 3):
        job.process(make_feed_df(spark, batches[batch_id]), batch_id)
    assert collect_sorted_tuples(job.result()) == [
        (1, 1, 0, 2),
        (2, 1, 1, 1),
        (4, 1, 0, 5),
    ]
    assert collect_sorted_tuples(job.quarantine.read().select("reading_id")) == [(3,)]


def test_crash_between_writes_recovers_without_loss_or_duplicates(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    job_dir = f"{tmp_path}/job"
    make_feed_df(
        spark, [make_reading(1, 2, 0, 24), make_reading(2, 3, 0, 25)]
    ).write.parquet(input_dir)

    def fail_commit(batch_id, df):
        raise OSError("the disk is gone")

    failing_job = DailyClusterStatsJob(spark, job_dir, CENTERS, width=1)
    failing_job.stats.commit = fail_commit
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(reading_stream(spark, input_dir))
    restarted_job = DailyClusterStatsJob(spark, job_dir, CENTERS, width=1)
    restarted_job.catch_up(reading_stream(spark, input_dir))
    assert collect_sorted_tuples(restarted_job.result()) == [
        (START_TIME.date(), 0, 1, 4, 1)
    ]
    assert collect_sorted_tuples(restarted_job.late.read().select("reading_id")) == [
        (2,)
    ]


def test_late_readings_retract_and_add_cluster_changes(spark, tmp_path):
    job = ClusterChangeDetector(spark, str(tmp_path), CENTERS, width=1)

    def process_batch(batch_id, readings):
        job.process(make_feed_df(spark, readings), batch_id)
        return collect_sorted_tuples(
            job.result().select("reading_id", "from_id", "to_id")
        )

    assert process_batch(
        0, [make_reading(1, 0, 1), make_reading(2, 10, 3), make_reading(3, 10, 5)]
    ) == [(2, 0, 1)]
    late_readings = [make_reading(4, 10, 2, 99), make_reading(5, 0, 4, 99)]
    assert process_batch(1, late_readings) == [(3, 0, 1), (4, 0, 1), (5, 1, 0)]


def test_in_order_batch_does_not_read_change_history(spark, tmp_path, monkeypatch):
    job = ClusterChangeDetector(spark, str(tmp_path), CENTERS, width=1)
    with monkeypatch.context() as patch:
        patch.setattr(job.verdicts, "read", None)
        for hour, value in enumerate([0, 10, 10], 1):
            job.process(make_feed_df(spark, [make_reading(hour, value, hour)]), hour)
    job.process(make_feed_df(spark, [make_reading(9, 10, 0, 99)]), 4)
    assert collect_sorted_tuples(
        job.result().select("reading_id", "from_id", "to_id")
    ) == [(1, 1, 0), (2, 0, 1)]


@pytest.mark.parametrize("as_table", [False, True])
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_daily_kmeans_handles_split_and_out_of_order_days(
    spark, tmp_path, order, as_table
):
    values = np.random.default_rng(14).uniform(0, 10, 18)
    readings = [
        make_reading(reading_id, value, 6 * reading_id)
        for reading_id, value in enumerate(values)
    ]
    for batch_id, chunk in enumerate(order):
        job = DailyKMeans(
            spark, str(tmp_path), CENTERS.to_frame(spark) if as_table else CENTERS
        )
        job.process(
            make_feed_df(spark, readings[slice(*(0, 5, 7, 18)[chunk : chunk + 2])]),
            batch_id,
        )
    expected = brute.decayed_kmeans(
        np.split(values[:, None], [4, 8, 12, 16]), CENTERS.vectors
    )
    for actual_column, expected_column in zip(
        zip(*collect_sorted_tuples(job.result())), ([0, 1], *expected)
    ):
        assert np.array(actual_column) == pytest.approx(expected_column)
    assert job.models.read().count() == 5 * len(CENTERS)


def test_drift_retrains_model_and_preserves_cluster_ids(spark, tmp_path):
    initial_centers = Centers(np.array([7, 8]), np.array([[10.0], [0.0]]))
    for batch_id, values in enumerate(
        [(-1, 1, 9, 11), (-1, 1, 29, 31), (-1, 1, 29, 31)]
    ):
        job = DriftRetrainingJob(spark, str(tmp_path), initial_centers, Radii(6, 3))
        readings = [
            make_reading(100 * batch_id + value, value, 1000 * batch_id)
            for value in values
        ]
        job.process(make_feed_df(spark, readings), batch_id)
    history_df = (
        job.result()
        .where("cluster_id = 7")
        .select("batch_id", "model_version", "center")
    )
    assert collect_sorted_tuples(history_df) == [
        (0, 0, [10]),
        (1, 1, [30]),
        (2, 1, [30]),
    ]


def test_match_cluster_ids_is_one_to_one():
    assert match_cluster_ids(CENTERS, np.array([[2.0], [1.0]])).vectors.tolist() == [
        [1],
        [2],
    ]


def test_upsert_keeps_latest_reading(spark, tmp_path):
    readings = [
        make_reading(1, 10, 5, 5),
        make_reading(2, 0, 1, 9),
        make_reading(3, 1, 2, 7, account=5),
    ]
    for available_readings in (readings[:1], readings, readings):
        job = ClusterUpsertJob(spark, str(tmp_path), CENTERS, width=1)
        job.load(points_frame(spark, [0, 0]))
        job.catch_up(make_feed_df(spark, available_readings), batches=2)
    result_df = job.table.read().select("point_id", "cluster_id", "reading_id")
    assert collect_sorted_tuples(result_df) == [(0, 0, None), (1, 1, 1), (5, 0, 3)]


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [make_reading(1, 10, 1), make_reading(2, 10, 1, account=7)],
        [make_reading(3, 9, 5, account=0)],
    ]
    for index, permutation in enumerate(itertools.permutations(batches)):
        job = ClusterUpsertJob(spark, f"{tmp_path}/{index}", CENTERS, width=1)
        job.load(points_frame(spark, [0, 0]))
        job.merge(make_feed_df(spark, permutation[0]))
        for _ in range(2):
            job.catch_up(
                make_feed_df(spark, permutation[0] + permutation[1]), batches=1
            )
        result_df = job.table.read().select("point_id", "reading_id")
        assert (
            collect_sorted_tuples(result_df) == [(0, 3), (1, 1), (7, 2)]
            and job.table.last_batch() == 2
        )


def test_backfill_rerun_delivers_new_readings_with_old_timestamps(spark, tmp_path):
    readings = [make_reading(1, 2, 50), make_reading(2, 9, 50), make_reading(3, 4, 0)]
    for available_readings in (readings[:1], readings, readings):
        job = ReadingScorer(spark, str(tmp_path), CENTERS, width=1)
        result_df = replay_readings(
            make_feed_df(spark, available_readings), job, deliveries=1
        )
    assert collect_sorted_tuples(result_df.select("reading_id")) == [(1,), (2,), (3,)]
    assert len(list((tmp_path / "inbox").iterdir())) == 2


@pytest.mark.parametrize("first", [slice(0, 2), slice(2, 4)])
def test_backfill_rerun_delivers_only_new_lines(spark, tmp_path, first):
    lines = [(1, 0, "1.50"), (1, 1, "x"), (2, 0, "1.5e0"), (3, 0, "-0"), (3, 1, "0")]
    for available_lines in (lines[first], lines, lines):
        lines_df = small_frame(spark, available_lines, SCHEMAS["tsv_lines"])
        job = PointIngestJob(spark, str(tmp_path), width=1)
        result_df = replay_files(lines_df, job, deliveries=1)
    assert collect_sorted_tuples(result_df) == [([0], 2, 3), ([1.5], 2, 1)]
    assert collect_sorted_tuples(job.quarantine.read().select("line")) == [("x",)]
