"""DuckDB reference queries for the jobs in :mod:`understory.plans.steps`."""

from understory.plans.common_sql import (
    DIMS_CTE,
    LIVE_POINTS_CTE,
    MEMBERS_CTE,
    POINTS_CTE,
    is_vector,
    labeled,
    model,
)

NEAREST_START_CTE = (
    f"{MEMBERS_CTE}, {model('start')}, {labeled('nearest', 'usable', 'start')}"
)

CANOPY_SHORTCUT_CTES = f"""{NEAREST_START_CTE},
occupied AS (
    SELECT canopy_id, min(cluster_id) AS cluster_id
    FROM "start" JOIN usable ON v = center JOIN members USING (id) GROUP BY canopy_id),
first_shared AS (
    SELECT id, min(cluster_id) AS cluster_id FROM members JOIN occupied USING (canopy_id)
    GROUP BY id),
shortcut AS (
    SELECT id, cluster_id, list_distance(v, center) AS distance
    FROM first_shared JOIN usable USING (id) JOIN "start" USING (cluster_id))"""

SELECT_SHORTCUT_OR_NEAREST = """
SELECT id AS point_id, coalesce(s.cluster_id, n.cluster_id) AS cluster_id,
    coalesce(s.distance, n.distance) AS distance, s.cluster_id IS NOT NULL AS via_canopy
FROM nearest n LEFT JOIN shortcut s USING (id)"""

ALL_MODELS_CTES = f"""{POINTS_CTE},
models AS MATERIALIZED (SELECT * FROM centers WHERE {is_vector("center")}),
labeled AS (
    SELECT model_name, id,
        unnest(min({{'distance': list_distance(v, center), 'cluster_id': cluster_id}}))
    FROM usable, models GROUP BY model_name, id)"""

SHARED_CANOPY_CENTER = f"""
WITH RECURSIVE {CANOPY_SHORTCUT_CTES}
SELECT id AS point_id, coalesce(cluster_id, -1) AS cluster_id
FROM usable LEFT JOIN shortcut USING (id)"""

CANOPY_ASSIGN = f"WITH RECURSIVE {CANOPY_SHORTCUT_CTES} {SELECT_SHORTCUT_OR_NEAREST}"

NEAREST_SHARED_ASSIGN = f"""
WITH RECURSIVE {NEAREST_START_CTE},
shortcut AS (
    SELECT p.id, unnest(min({{'distance': list_distance(p.v, center), 'cluster_id': cluster_id}}))
    FROM usable p JOIN members USING (id) JOIN leaders l ON l.id = canopy_id
    JOIN "start" ON list_distance(l.v, center) <= 30 GROUP BY p.id)
{SELECT_SHORTCUT_OR_NEAREST}"""

CANOPY_SHORTCUT_AUDIT = f"""
WITH RECURSIVE {CANOPY_SHORTCUT_CTES}
SELECT s.cluster_id AS shortcut_id, n.cluster_id AS nearest_id, count(*) AS n,
    sum(s.distance - n.distance) AS extra_distance
FROM shortcut s JOIN nearest n USING (id) GROUP BY 1, 2"""

UPDATE_CENTERS = f"""
WITH {LIVE_POINTS_CTE}, {DIMS_CTE}
SELECT cluster_id, dim, count(id) AS n, coalesce(sum(v[dim + 1]), 0) AS total,
    coalesce(avg(v[dim + 1]), any_value(center[dim + 1])) AS value
FROM live LEFT JOIN labeled USING (cluster_id), dims GROUP BY cluster_id, dim"""

CENTER_SHIFT = f"""
WITH {ALL_MODELS_CTES}, {DIMS_CTE},
gaps AS (
    SELECT model_name, cluster_id, avg(v[dim + 1]) - any_value(center[dim + 1]) AS gap
    FROM models LEFT JOIN labeled USING (model_name, cluster_id) LEFT JOIN usable USING (id), dims
    WHERE model_name IN ('start', 'live', 'trial') GROUP BY model_name, cluster_id, dim),
moves AS (
    SELECT model_name, sqrt(sum(gap * gap)) AS moved FROM gaps GROUP BY model_name, cluster_id)
SELECT model_name, coalesce(sum(moved), 0) AS shift, coalesce(max(moved), 0) AS max_moved,
    (count(*) - count(moved))::int AS n_empty, shift < 0.0001 AS converged
FROM moves GROUP BY model_name"""

MODEL_COSTS = f"""
WITH {ALL_MODELS_CTES}, sizes AS (SELECT model_name, count(*)::int AS k FROM models GROUP BY ALL)
SELECT model_name, k, count(id) AS n, coalesce(sum(distance), 0) AS distance_cost,
    coalesce(sum(distance * distance), 0) AS squared_cost
FROM sizes LEFT JOIN labeled USING (model_name) GROUP BY model_name, k"""
