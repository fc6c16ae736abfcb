"""DuckDB reference queries for the jobs in :mod:`understory.plans.distances`."""

from understory.plans.common_sql import (
    DEDUPLICATED_POINTS_CTE,
    DIMS_CTE,
    LIVE_POINTS_CTE,
    POINTS_CTE,
    model,
)

PAIRS_CTE = f"""{POINTS_CTE}, pairs AS (
    SELECT pair_id, l.v AS a, r.v AS b FROM point_pairs
    LEFT JOIN usable l ON l.id = left_id LEFT JOIN usable r ON r.id = right_id)"""

PAIR_DISTANCES = (
    f"WITH {PAIRS_CTE} SELECT pair_id, list_distance(a, b) AS distance FROM pairs"
)

PAIR_COSINES = f"""
WITH {PAIRS_CTE}
SELECT pair_id, list_dot_product(a, b)
    / nullif(sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)), 0) AS cosine
FROM pairs"""

STORE_CENTROIDS = f"""
WITH {POINTS_CTE}, {DIMS_CTE}
SELECT store_id, dim, avg(v[dim + 1]) AS value, count(*) AS n
FROM usable, dims WHERE store_id IS NOT NULL GROUP BY store_id, dim"""

PREDICT_CLUSTERS = f"""
WITH {LIVE_POINTS_CTE}
SELECT point_id, cluster_id, distance FROM points LEFT JOIN labeled ON id = point_id"""

NEAREST_CENTER_LARGE_MODEL = f"""
WITH {POINTS_CTE}, {model("fine")},
best AS (
    SELECT id, min({{'distance': list_distance(v, center), 'id': cluster_id}}, 2) AS two
    FROM usable, fine GROUP BY id)
SELECT id AS point_id, two[1].id AS cluster_id, two[1].distance AS distance,
    two[2].id AS second_id, two[2].distance AS second_distance
FROM best"""

MOST_SIMILAR_CENTER = f"""
WITH {POINTS_CTE}, {model("live")},
tied AS (
    SELECT id, cluster_id, list_cosine_similarity(v, center) AS cosine FROM usable, live
    WHERE (list_min(v) <> 0 OR list_max(v) <> 0)
        AND (list_min(center) <> 0 OR list_max(center) <> 0)
    QUALIFY cosine >= max(cosine) OVER (PARTITION BY id) - 1e-12)
SELECT id AS point_id, min(cluster_id) AS cluster_id, max(cosine) AS cosine FROM tied GROUP BY id"""

LOOSE_RADIUS_JOIN = f"""
WITH {POINTS_CTE}, {model("live")}
SELECT cluster_id, id AS point_id, list_distance(v, center) AS distance
FROM usable, live WHERE distance <= 30"""

TIGHT_RADIUS_PRUNE = f"""
WITH {POINTS_CTE}, {model("live")}
SELECT id AS point_id, v AS features FROM usable
WHERE NOT EXISTS (SELECT 1 FROM live WHERE list_distance(v, center) < 20)"""

NEAR_DUPLICATE_POINTS = f"""
WITH {DEDUPLICATED_POINTS_CTE},
shifted AS (SELECT *, floor(v[1]) + unnest([-1, 0, 1]) AS band FROM collapsed)
SELECT a.id AS left_id, b.id AS right_id, list_distance(a.v, b.v) AS distance
FROM shifted a JOIN collapsed b ON a.band = floor(b.v[1]) AND a.id < b.id WHERE distance < 1"""
