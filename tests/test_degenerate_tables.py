"""Tests for jobs whose input tables are empty or missing centers or hubs."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from understory import plans


@pytest.fixture
def run_without(spark, data_dir, tmp_path):
    """Return a function that runs a job with one table filtered by ``predicate`` (emptied by default)."""

    def run(job_name, table_name, predicate=pc.scalar(False), *job_args):
        for source in Path(data_dir).glob("*.parquet"):
            if source.stem == table_name:
                pq.write_table(
                    pq.read_table(source).filter(predicate), tmp_path / source.name
                )
            else:
                (tmp_path / source.name).symlink_to(source)
        return plans.get_jobs()[job_name](spark, str(tmp_path), *job_args).collect()

    return run


@pytest.mark.parametrize(
    "name",
    ["most_similar_center", "center_shift", "cluster_separation", "refit_stored_model"],
)
def test_returns_no_rows_without_centers(run_without, name):
    assert run_without(name, "centers") == []


@pytest.mark.parametrize(
    "name",
    ["predict_clusters", "score_tsv_files", "canopy_assign", "train_points_table"],
)
def test_jobs_requiring_a_model_raise_without_centers(run_without, name):
    with pytest.raises(ValueError, match="no usable center"):
        run_without(name, "centers")


def test_prune_keeps_all_points_without_centers(run_without, data):
    assert len(run_without("tight_radius_prune", "centers")) == len(data.points.ids)


@pytest.mark.parametrize(
    "name",
    [
        "merged_canopy_members",
        "near_duplicate_points",
        "kmeans_elbow_curve",
        "tune_tight_radius",
    ],
)
def test_returns_no_rows_without_points(run_without, name):
    assert run_without(name, "points") == []


def test_model_costs_are_zero_without_points(run_without):
    assert {row[2:] for row in run_without("model_costs", "points")} == {(0, 0, 0)}


def test_segmentation_raises_with_too_few_users(run_without):
    with pytest.raises(ValueError, match="from 0 users"):
        run_without("segment_event_users", "events")


def test_nearest_hub_is_null_without_hubs(run_without):
    rows = run_without(
        "place_nearest_hub", "places", predicate=pc.field("kind") == "home"
    )
    assert {row[1:] for row in rows} == {(None, None)}


def test_extend_canopies_processes_new_readings_on_rerun(
    run_without, run_job, data, tmp_path
):
    ids = data.readings().ids
    output_dir = f"{tmp_path}/output"
    run_without(
        "extend_canopies", "point_feed", pc.field("reading_id") > ids[99], output_dir
    )
    extended_rows = run_job("extend_canopies", output_dir)
    assert {row["reading_id"] for row in extended_rows} == set(ids)
    assert len(run_job("extend_canopies", output_dir)) == len(extended_rows)
