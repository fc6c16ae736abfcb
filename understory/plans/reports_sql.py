"""DuckDB reference queries for the jobs in :mod:`understory.plans.reports`."""

from string import ascii_lowercase, ascii_uppercase

from understory.plans.common_sql import (
    DEDUPLICATED_POINTS_CTE,
    DIMS_CTE,
    LIVE_POINTS_CTE,
    LIVE_READINGS_CTE,
    POINTS_CTE,
    is_vector,
    labeled,
    model,
)

ACCOUNT_TYPES_CTE = f"""types AS (
    SELECT DISTINCT point_id AS id,
        translate(trim(label, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS label
    FROM point_labels WHERE trim(label, ' ') <> '')"""

COMPARE_MODELS = f"""
WITH {LIVE_POINTS_CTE}, {model("trial")}, {labeled("proposed", "usable", "trial")},
moves AS (
    SELECT labeled.cluster_id AS live_id, proposed.cluster_id AS trial_id, count(*) AS n
    FROM labeled JOIN proposed USING (id) GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY live_id) AS share,
    row_number() OVER (PARTITION BY live_id ORDER BY n DESC, trial_id) = 1 AS best_match
FROM moves"""

CLUSTER_PROFILES = f"""
WITH {LIVE_POINTS_CTE}, {DIMS_CTE},
cells AS (SELECT cluster_id, dim, v[dim + 1] AS x FROM labeled, dims),
population AS (SELECT dim, avg(x) AS mean, stddev_pop(x) AS sd FROM cells GROUP BY dim)
SELECT cluster_id, dim, count(*) AS n, avg(x) AS mean_value, stddev_pop(x) AS sd_value,
    min(x) AS min_value, max(x) AS max_value, (avg(x) - mean) / nullif(sd, 0) AS contrast
FROM cells JOIN population USING (dim) GROUP BY cluster_id, dim, mean, sd"""

CLUSTER_EXEMPLARS = f"""
WITH {DEDUPLICATED_POINTS_CTE}, {model("live")}, {labeled("labeled", "collapsed", "live")}
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, id))::int AS rank,
    id AS point_id, distance
FROM labeled QUALIFY rank <= 10"""

CLUSTER_OUTLIERS = f"""
WITH {LIVE_POINTS_CTE},
covering AS (
    SELECT cluster_id, distance FROM labeled
    QUALIFY 100 * count(*) OVER (PARTITION BY cluster_id ORDER BY distance)
        >= 99 * count(*) OVER (PARTITION BY cluster_id)),
cutoffs AS (SELECT cluster_id, min(distance) AS cutoff FROM covering GROUP BY cluster_id)
SELECT id AS point_id, cluster_id, distance, cutoff
FROM labeled JOIN cutoffs USING (cluster_id) WHERE distance > cutoff"""

CLUSTER_SILHOUETTES = f"""
WITH {POINTS_CTE},
models AS MATERIALIZED (
    SELECT * FROM centers WHERE model_name IN ('live', 'trial') AND {is_vector("center")}),
gaps AS (SELECT id, models.*, list_distance(v, center) AS gap FROM usable, models),
own AS (
    SELECT * FROM gaps
    QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY gap, cluster_id) = 1),
scores AS (
    SELECT a.model_name, a.cluster_id, coalesce(1 - a.gap / min(b.gap), 0) AS score
    FROM own a LEFT JOIN gaps b
        ON a.id = b.id AND a.model_name = b.model_name AND a.center <> b.center
    GROUP BY a.model_name, a.cluster_id, a.id, a.gap),
overall AS (SELECT model_name, avg(score) AS model_silhouette FROM scores GROUP BY model_name)
SELECT model_name, cluster_id, count(*) AS n, avg(score) AS silhouette, model_silhouette
FROM scores JOIN overall USING (model_name) GROUP BY ALL"""

CLUSTER_SEPARATION = f"""
WITH {LIVE_POINTS_CTE}, {DIMS_CTE},
means AS (SELECT cluster_id, dim, avg(v[dim + 1]) AS x FROM labeled, dims GROUP BY 1, 2),
centroids AS (SELECT cluster_id, list(x ORDER BY dim) AS centroid FROM means GROUP BY 1),
clusters AS (
    SELECT cluster_id, centroid, count(*) AS n, avg(list_distance(v, centroid)) AS scatter
    FROM labeled JOIN centroids USING (cluster_id) GROUP BY 1, 2)
SELECT a.cluster_id, a.n, a.scatter, b.cluster_id AS rival_id,
    (a.scatter + b.scatter) / list_distance(a.centroid, b.centroid) AS ratio
FROM clusters a LEFT JOIN clusters b ON a.cluster_id <> b.cluster_id
QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY ratio DESC, rival_id) = 1"""

CLUSTER_LABEL_PURITY = f"""
WITH {LIVE_POINTS_CTE}, {ACCOUNT_TYPES_CTE},
counts AS (SELECT cluster_id, label, count(*) AS n FROM labeled JOIN types USING (id) GROUP BY ALL)
SELECT cluster_id, sum(n)::bigint AS n_labels, first(label ORDER BY n DESC, label) AS top_label,
    max(n) / sum(n) AS purity
FROM counts GROUP BY cluster_id"""

NEAREST_CENTROID_CLASSIFIER = f"""
WITH {POINTS_CTE}, {ACCOUNT_TYPES_CTE}, {DIMS_CTE},
means AS (
    SELECT label, dim, avg(v[dim + 1]) AS x FROM usable JOIN types USING (id), dims GROUP BY 1, 2),
centroids AS (SELECT label AS cluster_id, list(x ORDER BY dim) AS center FROM means GROUP BY 1),
{labeled("labeled", "usable", "centroids")}
SELECT id AS point_id, cluster_id AS predicted, distance, bool_or(label = cluster_id) AS agrees
FROM labeled LEFT JOIN types USING (id) GROUP BY 1, 2, 3"""

STORE_CLUSTER_MIX = f"""
WITH {LIVE_POINTS_CTE},
counts AS (
    SELECT store_id, cluster_id, count(*) AS n FROM labeled WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY store_id) AS share,
    share / (sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER ()) AS lift
FROM counts"""

CLUSTER_MIGRATION_WEEKLY = f"""
WITH {LIVE_READINGS_CTE},
weeks AS (
    SELECT point_id, date_trunc('week', observed_at)::date AS week_start,
        last(cluster_id ORDER BY observed_at, id) AS cluster_id
    FROM labeled GROUP BY 1, 2)
SELECT b.week_start, a.cluster_id AS from_id, b.cluster_id AS to_id, count(*) AS n
FROM weeks a JOIN weeks b ON a.point_id = b.point_id AND a.week_start + 7 = b.week_start
GROUP BY ALL"""

CLUSTER_DRIFT_WEEKLY = f"""
WITH {LIVE_READINGS_CTE}, {DIMS_CTE},
gaps AS (
    SELECT date_trunc('week', observed_at)::date AS week_start, cluster_id, dim, count(*) AS size,
        avg(v[dim + 1] - center[dim + 1]) AS gap, avg(distance) AS mean
    FROM labeled JOIN live USING (cluster_id), dims WHERE observed_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT week_start, cluster_id, max(size) AS n, n / sum(n) OVER (PARTITION BY week_start) AS share,
    sqrt(sum(gap * gap)) AS drift, max(mean) AS mean_distance
FROM gaps GROUP BY week_start, cluster_id"""
