"""Test the iterative training jobs step by step against a brute-force reference."""

from collections import Counter, defaultdict
from hashlib import md5
from operator import itemgetter

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    center_rows,
    centers_from_rows,
    where,
    read_latest_output,
)
from understory import ClusterModel
from understory.plans.features_sql import (
    ASSEMBLE_PROFILE_VECTORS,
    SELECT_FLAGGED_ATTRIBUTES,
)
from understory.sources.folders import require_published_dir
from understory.sources.models import load_centers


def final_center_rows(ids, steps):
    return center_rows(ids, steps[-1].centers, n=steps[-1].n, iterations=len(steps))


def check_training_history(rows, points, k, max_iterations):
    """Assert invariants that hold for any initial centers and canopies; return the final centers."""
    last_iteration = max(row["iteration"] for row in rows)
    centers = [
        centers_from_rows(where(rows, iteration=i)) for i in range(last_iteration + 1)
    ]
    assert centers[0].shape == (k, points.shape[1])
    assert (brute.distances(centers[0], points).min(axis=1) == 0).all()
    assert {row["n"] for row in where(rows, iteration=0)} == {None}
    for iteration in range(1, last_iteration + 1):
        previous = centers[iteration - 1]
        current = centers[iteration]
        clusters = sorted(
            where(rows, iteration=iteration, dim=0), key=itemgetter("cluster_id")
        )
        sizes = [row["n"] for row in clusters]
        assert sum(sizes) == len(points)
        assert np.average(current, axis=0, weights=sizes) == pytest.approx(
            points.mean(axis=0)
        )
        if brute.distances(previous, points).min() > 0:
            (step,) = brute.kmeans(points, previous, 1)
            assert sizes == step.n.tolist()
            assert current == pytest.approx(step.centers)
            assert [row.get("cost", 0) for row in clusters] in (
                [0] * k,
                pytest.approx(step.cost),
            )
        shift = np.linalg.norm(current - previous, axis=1).sum()
        assert clusters[0].get("shift", shift) == pytest.approx(shift)
        assert (shift < 1e-4 or iteration == max_iterations) == (
            iteration == last_iteration
        )
    return centers[-1]


@pytest.mark.parametrize(
    ("name", "k", "iterations"),
    [
        ("train_tsv_example", 3, 4),
        ("train_tsv_all_parameters", 5, 10),
        ("train_tsv_default_settings", 2, 10),
    ],
)
def test_training_on_tsv_files(spark, run_job, data, tmp_path, name, k, iterations):
    points = data.text_points("tsv_lines", "\t", 13)
    final_centers = check_training_history(
        run_job(name, str(tmp_path)), points, k, iterations
    )
    assert (load_centers(spark, f"{tmp_path}/model").vectors == final_centers).all()
    assert len(read_latest_output(tmp_path / "quarantine")) + len(points) == len(
        data.rows("tsv_lines")
    )


def test_training_on_csv_files(run_job, data):
    rows = run_job("train_csv_points")
    for k in (2, 3):
        check_training_history(
            where(rows, k=k), data.text_points("csv_lines", ",", 2), k, 4
        )


def test_training_on_profiles(run_job, duck, tmp_path):
    rows = run_job("train_profiles_from_metadata", str(tmp_path))
    dimension_rows = read_latest_output(
        next(tmp_path.glob("model/*/dimensions"))
    ).to_pylist()
    dim_by_feature = {
        (row["attribute"], row["level"]): row["dim"] for row in dimension_rows
    }
    points = np.array(
        [vector for _, vector in duck.sql(ASSEMBLE_PROFILE_VECTORS).fetchall()]
    )
    indexed_rows = [
        row | {"dim": dim_by_feature[row["attribute"], row["level"]]} for row in rows
    ]
    check_training_history(indexed_rows, points, 5, 4)
    assert dim_by_feature["age", ""] == 0
    assert (
        "reserved"
        in read_latest_output(tmp_path / "malformed_metadata")["line"].to_pylist()
    )


def test_training_on_points_table(run_job, data, tmp_path, any_size):
    points = data.points
    initial_model = data.model("start")
    memberships = brute.assign_merged_canopies(
        points.matrix, [row["batch_id"] for row in points.rows], 30, 20
    )
    steps = brute.kmeans(
        points.matrix, initial_model.matrix, rule=brute.first_shared(memberships)
    )
    assert_same_rows(
        run_job("train_points_table", str(tmp_path)),
        final_center_rows(initial_model.ids, steps),
    )
    assert len(read_latest_output(tmp_path / "quarantine")) + len(points.ids) == len(
        data.rows("points")
    )


def test_training_with_explicit_shard_counts(run_job, data, tmp_path):
    (ids, points, _), initial_model = data.points, data.model("start")
    rows = run_job("train_with_chosen_shards", str(tmp_path))
    for num_shards in (1, 4, 16):
        memberships = brute.assign_merged_canopies(
            points, [point_id % num_shards for point_id in ids], 30, 20
        )
        steps = brute.kmeans(
            points, initial_model.matrix, 4, brute.first_shared(memberships)
        )
        num_canopies = len(set().union(*memberships))
        expected = [
            {"iteration": iteration} | row
            for iteration, step in enumerate(steps, 1)
            for row in center_rows(
                initial_model.ids, step.centers, n=step.n, n_canopies=num_canopies
            )
        ]
        assert_same_rows(where(rows, num_shards=num_shards), expected)
        assert set(
            read_latest_output(tmp_path / f"model-{num_shards}")[
                "num_shards"
            ].to_pylist()
        ) == {num_shards}


def test_new_profiles_are_labeled_using_saved_dimensions(run_job, data, duck):
    lines = {row["profile_id"]: row["line"] for row in data.rows("profile_lines")}
    new_ids = {
        key for key, line in lines.items() if line.split("\t")[10:11] == ["reseller"]
    }
    valid_ids = {key for key, _ in duck.sql(ASSEMBLE_PROFILE_VECTORS).fetchall()}
    numeric_values = defaultdict(list)
    categorical_values = defaultdict(set)
    fields = duck.sql(f"{SELECT_FLAGGED_ATTRIBUTES} ORDER BY position").fetchall()
    for key, _, position, is_categorical, value in fields:
        if is_categorical and value is not None:
            categorical_values[key].add((position, value))
        elif not is_categorical and key in valid_ids:
            numeric_values[key].append(float(value))
    levels = set().union(*(categorical_values[key] for key in lines.keys() - new_ids))

    def encode_profiles(keys):
        return np.array(
            [
                numeric_values[key]
                + [level in categorical_values[key] for level in levels]
                for key in keys
            ]
        )

    id_by_digest = {
        md5(lines[key].encode()).hexdigest(): key for key in valid_ids - new_ids
    }
    initial_centers = encode_profiles(
        id_by_digest[digest] for digest in sorted(id_by_digest)[:5]
    )
    centers = brute.kmeans(encode_profiles(valid_ids - new_ids), initial_centers)[
        -1
    ].centers
    expected = []
    for key in new_ids:
        prediction = [None] * 3
        if key in valid_ids:
            (distances,) = brute.distances(encode_profiles([key]), centers)
            prediction = (
                int(distances.argmin()),
                distances.min(),
                len(categorical_values[key] - levels),
            )
        columns = "profile_id", "cluster_id", "distance", "n_unseen"
        expected.append(dict(zip(columns, [key, *prediction])))
    assert_same_rows(run_job("label_new_profiles"), expected)


def test_place_local_canopies(run_job, data):
    ids, points, _ = data.vectors("places", "place_id", "coords", 2)
    shard_by_place = {
        row["place_id"]: row["shard_id"] for row in data.rows("place_shards")
    }
    shards = list(map(shard_by_place.get, ids))
    expected = [
        {
            "shard_id": shards[index],
            "canopy_id": ids[leader],
            "place_id": ids[index],
            "distance": np.linalg.norm(points[index] - points[leader]),
        }
        for index, leaders in enumerate(
            brute.assign_local_canopies(points, shards, 7, 3)
        )
        for leader in leaders
    ]
    assert_same_rows(run_job("place_local_canopies"), expected)


def test_hubs_move_to_centroids_of_assigned_homes(run_job, data, tmp_path):
    homes, hubs = (
        data.vectors("places", "place_id", "coords", 2, kind=kind)
        for kind in ("home", "hub")
    )

    def assign_nearest(points, centers):
        distances = brute.distances(points, centers)
        return (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)

    steps = brute.kmeans(homes.matrix, hubs.matrix, 4, assign_nearest)
    labels = assign_nearest(homes.matrix, steps[-1].centers)
    expected = []
    for index, (x, y) in enumerate(steps[-1].centers):
        members = homes.matrix[labels == index]
        metrics = {
            "n": len(members),
            "cost": np.square(members - (x, y)).sum(),
            "iterations": len(steps),
        }
        expected.append({"cluster_id": hubs.ids[index], "x": x, "y": y} | metrics)
    assert_same_rows(run_job("place_kmeans_from_hubs", str(tmp_path)), expected)
    saved_cluster_ids = (
        read_latest_output(tmp_path / "labeled")
        .sort_by("home_id")["cluster_id"]
        .to_pylist()
    )
    assert saved_cluster_ids == [hubs.ids[label] for label in labels]


def test_resumed_training_matches_uninterrupted_run(run_job, data):
    points = data.points.matrix
    initial_model = data.model("start")
    rule = brute.first_shared(brute.assign_canopies(points, 30, 20))
    expected = [
        {
            "iteration": iteration,
            "cluster_id": cluster_id,
            "n": int(n),
            "cost": cost,
            "moved": shift,
        }
        for iteration, step in enumerate(
            brute.kmeans(points, initial_model.matrix, rule=rule), 1
        )
        for cluster_id, n, cost, shift in zip(
            initial_model.ids, step.n, step.cost, step.moved
        )
    ]
    assert_same_rows(run_job("train_resume_after_stop"), expected)


def test_requested_runs(spark, run_job, data, tmp_path):
    ids, points, point_rows = data.points
    results = {
        row["run_id"]: row for row in run_job("train_requested_runs", str(tmp_path))
    }
    rejected_ids = read_latest_output(tmp_path / "refused")["run_id"].to_pylist()
    defaults = {"k": 2, "max_iterations": 10, "epsilon": 1e-4, "t1": 0, "t2": 0}
    for request in data.rows("run_requests"):
        result = results.pop(request["run_id"])
        overrides = {
            name: value for name, value in request.items() if value is not None
        }
        k, max_iterations, epsilon, t1, t2 = itemgetter(*defaults)(defaults | overrides)
        is_valid = 1 <= k <= len(ids) and max_iterations >= 0 and 0 <= epsilon < np.inf
        is_valid &= np.inf > t1 > t2 >= 0 or t1 == t2 == 0
        assert result["accepted"] == is_valid != (request["run_id"] in rejected_ids)
        if not is_valid:
            assert list(result.values())[2:] == [None] * 5
            continue
        assert len(set(result["start_ids"])) == k
        initial_centers = points[
            [ids.index(point_id) for point_id in result["start_ids"]]
        ]
        rule = brute.nearest
        if t2:
            shards = [row["batch_id"] for row in point_rows]
            rule = brute.first_shared(
                brute.assign_merged_canopies(points, shards, t1, t2)
            )
        steps = brute.kmeans(points, initial_centers, max_iterations, rule, epsilon)
        final_centers = steps[-1].centers if steps else initial_centers
        assert np.array(result["centers"]) == pytest.approx(final_centers)
        assert result["sizes"] == (steps[-1].n.tolist() if steps else None)
        assert result["iterations"] == len(steps)
        assert result["cost"] == pytest.approx(
            brute.squared_cost(points, final_centers)
        )
        saved_centers = load_centers(spark, f"{tmp_path}/models/{request['run_id']}")
        assert saved_centers.vectors.tolist() == result["centers"]
    assert not results


def test_accounts_are_labeled_by_saved_model(spark, run_job, data, tmp_path):
    rows = run_job("fit_and_label_accounts", str(tmp_path))
    centers = ClusterModel.load(
        require_published_dir(spark, f"{tmp_path}/model")
    ).centers.vectors
    labels = dict(
        zip(data.points.ids, brute.nearest(data.points.matrix, centers).tolist())
    )
    account_ids = (row["point_id"] for row in data.rows("points"))
    assert len(centers) == 8
    assert_same_rows(
        rows, [{"point_id": key, "cluster_id": labels.get(key)} for key in account_ids]
    )


def test_comparing_assignment_rules(run_job, data):
    points = data.points.matrix
    initial_centers = data.model("start").matrix
    memberships = brute.assign_canopies(points, 30, 20)
    expected = []
    rules = {
        "first_shared": brute.first_shared(memberships),
        "nearest_shared": brute.nearest_shared(memberships, 30),
        "nearest": brute.nearest,
    }
    for name, rule in rules.items():
        for iteration, step in enumerate(
            brute.kmeans(points, initial_centers, rule=rule), 1
        ):
            metrics = {"cost": step.cost.sum(), "shift": step.moved.sum()}
            n_empty = int((step.n == 0).sum())
            expected.append(
                {"rule": name, "iteration": iteration, **metrics, "n_empty": n_empty}
            )
    assert_same_rows(run_job("compare_assignment_rules"), expected)


def test_user_segments(run_job, data):
    event_types = ["click", "error", "purchase", "signup", "view"]
    counts = defaultdict(Counter)
    for event in data.rows("events"):
        if event["user_id"] is not None:
            counts[event["user_id"]][event["event_type"]] += 1

    def get_hash_ordered_vectors(salt):
        users = sorted(
            counts, key=lambda user: md5(f"{salt}:42:{user}".encode()).digest()
        )
        return np.array(
            [
                [counts[user][event_type] for event_type in event_types]
                for user in users
            ],
            float,
        )

    points = get_hash_ordered_vectors("canopy")
    rule = brute.first_shared(brute.assign_canopies(points, 10.5, 7.5))
    centers = brute.kmeans(points, get_hash_ordered_vectors("init")[:3], 4, rule)[
        -1
    ].centers
    sizes = np.bincount(brute.nearest(points, centers), minlength=3).tolist()
    expected = [
        {
            "cluster_id": cluster_id,
            "event_type": event_type,
            "value": value,
            "n": sizes[cluster_id],
        }
        for cluster_id, center in enumerate(centers)
        for event_type, value in zip(event_types, center)
    ]
    assert_same_rows(run_job("segment_event_users"), expected)


def test_refitting_stored_model(spark, run_job, data, tmp_path):
    live_model = data.model("live")
    steps = brute.kmeans(data.points.matrix, live_model.matrix)
    assert_same_rows(
        run_job("refit_stored_model", str(tmp_path)),
        final_center_rows(live_model.ids, steps),
    )
    saved_centers = load_centers(spark, f"{tmp_path}/model")
    assert (
        saved_centers.ids.tolist() == live_model.ids
        and saved_centers.vectors == pytest.approx(steps[-1].centers)
    )


def test_nearest_shared_kmeans(run_job, data):
    points = data.points.matrix
    initial_model = data.model("start")
    rule = brute.nearest_shared(brute.assign_canopies(points, 30, 20), 30)
    steps = brute.kmeans(points, initial_model.matrix, rule=rule)
    assert_same_rows(
        run_job("nearest_shared_kmeans"), final_center_rows(initial_model.ids, steps)
    )


def test_canopy_seeded_kmeans(run_job, data):
    ids, points, _ = data.points
    members = defaultdict(list)
    for index, leaders in enumerate(brute.assign_canopies(points, 30, 20)):
        for leader in leaders:
            members[ids[leader]].append(index)
    large_canopy_ids = sorted(
        leader
        for leader, indices in members.items()
        if 100 * len(indices) >= len(points)
    )
    steps = brute.kmeans(
        points, [points[members[leader]].mean(axis=0) for leader in large_canopy_ids]
    )
    assert_same_rows(
        run_job("canopy_seeded_kmeans"), final_center_rows(large_canopy_ids, steps)
    )


def test_bucketed_weighted_kmeans_matches_kmeans_on_snapped_points(run_job, data):
    points = data.points.matrix
    trial_model = data.model("trial")
    snapped = np.floor(points[points.min(axis=1) >= 0] / 10 + 0.5) * 10
    last_step = brute.kmeans(snapped, trial_model.matrix)[-1]
    cell_counts = [
        len({*map(tuple, snapped[last_step.labels == index])})
        for index in range(len(trial_model.ids))
    ]
    expected = center_rows(
        trial_model.ids, last_step.centers, n_cells=cell_counts, n=last_step.n
    )
    assert_same_rows(run_job("bucketed_weighted_kmeans"), expected)


def test_standardized_kmeans(run_job, data, tmp_path):
    points = data.points.matrix
    trial_model = data.model("trial")
    stddevs = points.std(axis=0)
    scale = np.where(stddevs > 0, stddevs, 1)
    last_step = brute.kmeans(points / scale, trial_model.matrix / scale)[-1]
    rows = run_job("standardized_kmeans", str(tmp_path))
    saved_model = read_latest_output(tmp_path / "model").to_pydict()
    assert np.array(saved_model["center"]) == pytest.approx(last_step.centers * scale)
    assert saved_model["deviations"][0] == pytest.approx(stddevs)
    for row in rows:
        assert row.pop("sd_value") == pytest.approx(stddevs[row["dim"]])
    assert_same_rows(
        rows, center_rows(trial_model.ids, last_step.centers * scale, n=last_step.n)
    )


def test_cosine_kmeans(run_job, data):
    _, vectors, rows = data.vectors("embeddings", "vec_id", "embedding", 64)
    rows = [row for row, vector in zip(rows, vectors) if vector.any()]
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors if vector.any()]
    )
    labels = sorted({row["label"] for row in rows} - {None})
    initial_centers = [
        unit_vectors[[row["label"] == label for row in rows]].mean(axis=0)
        for label in labels
    ]

    def cosine_similarity(centers):
        return unit_vectors @ centers.T / np.linalg.norm(centers, axis=1)

    steps = brute.kmeans(
        unit_vectors,
        initial_centers,
        10,
        lambda _, centers: cosine_similarity(centers).argmax(axis=1),
        0,
    )
    expected = [
        {
            "vec_id": row["vec_id"],
            "cluster_id": labels[similarities.argmax()],
            "cosine": similarities.max(),
        }
        for row, similarities in zip(rows, cosine_similarity(steps[-1].centers))
    ]
    assert_same_rows(run_job("cosine_kmeans"), expected)


def test_kmeans_per_store(run_job, data):
    live_model = data.model("live")
    points_by_store = defaultdict(list)
    expected = []
    for row in data.points.rows:
        points_by_store[row["store_id"]].append(row["features"])
    for store_id in points_by_store.keys() - {None}:
        steps = brute.kmeans(np.array(points_by_store[store_id]), live_model.matrix, 4)
        shifts = np.linalg.norm(steps[-1].centers - live_model.matrix, axis=1)
        for cluster_id, n, shift in zip(live_model.ids, steps[-1].n.tolist(), shifts):
            metrics = {"n": n, "moved": shift, "iterations": len(steps)}
            expected.append({"store_id": store_id, "cluster_id": cluster_id} | metrics)
    assert_same_rows(run_job("kmeans_per_store"), expected)


def test_cross_validation(run_job, data):
    ids, points, _ = data.points
    expected = []
    for model_name in ("live", "trial"):
        for fold in range(5):
            test_mask = np.array(ids) % 5 == fold
            splits = {"train_cost": points[~test_mask], "test_cost": points[test_mask]}
            centers = brute.kmeans(
                points[~test_mask], data.model(model_name).matrix, 4
            )[-1].centers
            costs = {
                column: (
                    brute.squared_cost(split, centers) / len(split)
                    if len(split)
                    else None
                )
                for column, split in splits.items()
            }
            n_test = len(splits["test_cost"])
            expected.append(
                {"model_name": model_name, "fold": fold, "n_test": n_test} | costs
            )
    assert_same_rows(run_job("cross_validate_kmeans"), expected)


def test_best_of_restarts(spark, run_job, data, tmp_path):
    ids, points, _ = data.points
    rule = brute.first_shared(brute.assign_canopies(points, 30, 20))
    rows = run_job("kmeans_best_of_restarts", str(tmp_path))
    saved_centers = load_centers(spark, f"{tmp_path}/model").vectors
    assert brute.squared_cost(points, saved_centers) == pytest.approx(
        min(row["cost"] for row in rows)
    )
    assert sorted(row["seed"] for row in rows) == [1, 2, 3, 4, 5]
    for row in rows:
        assert len(set(row["start_ids"])) == 8
        initial_centers = points[[ids.index(point_id) for point_id in row["start_ids"]]]
        steps = brute.kmeans(points, initial_centers, rule=rule)
        assert row["cost"] == pytest.approx(
            brute.squared_cost(points, steps[-1].centers)
        )
    assert [row["cost"] for row in rows if row["is_best"]] == [
        min(row["cost"] for row in rows)
    ]


def test_streaming_daily_kmeans(run_job, data):
    live_model = data.model("live")
    points_by_day = defaultdict(list)
    for row in data.readings().rows:
        points_by_day[row["received_at"].date()].append(row["features"])
    centers, weight, n = brute.decayed_kmeans(
        [points_by_day[day] for day in sorted(points_by_day)], live_model.matrix
    )
    expected = center_rows(live_model.ids, centers, weight=weight, n=n)
    assert_same_rows(run_job("stream_kmeans_daily"), expected)
