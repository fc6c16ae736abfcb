"""DuckDB reference queries for the final output of the jobs in :mod:`understory.plans.streams`."""

from understory.plans.common_sql import (
    LEADERS_CTE,
    LIVE_READINGS_CTE,
    POINTS_CTE,
    READINGS_CTE,
    TSV_POINTS_CTE,
    labeled,
    model,
)

UPSERT_POINT_CLUSTERS = f"""
WITH {POINTS_CTE}, {READINGS_CTE}, {model("live")},
versions AS (
    SELECT point_id AS id, v, id AS reading_id, observed_at FROM readings
    WHERE point_id IS NOT NULL AND observed_at IS NOT NULL
    UNION ALL SELECT id, v, NULL, NULL FROM usable),
newest AS (
    SELECT * FROM versions QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY observed_at DESC NULLS LAST, reading_id DESC) = 1),
{labeled("labeled", "newest", "live")}
SELECT id AS point_id, cluster_id, distance, reading_id, observed_at FROM labeled"""

STREAM_INGEST_TSV_FILES = f"""
WITH {TSV_POINTS_CTE}
SELECT v AS features, count(*) AS weight, min(file_id) AS first_file_id FROM parsed GROUP BY v"""

STREAM_SCORE_READINGS = f"""
WITH {LIVE_READINGS_CTE} SELECT id AS reading_id, point_id, cluster_id, distance FROM labeled"""

STREAM_DAILY_CLUSTER_STATS = f"""
WITH {LIVE_READINGS_CTE},
timed AS (
    SELECT *, received_at > observed_at + INTERVAL 24 HOUR AS late
    FROM labeled WHERE observed_at IS NOT NULL)
SELECT observed_at::date AS observed_day, cluster_id, count(*) FILTER (NOT late) AS n,
    coalesce(sum(distance * distance) FILTER (NOT late), 0) AS cost,
    count(*) FILTER (late) AS n_late
FROM timed GROUP BY 1, 2"""

STREAM_CLUSTER_CHANGES = f"""
WITH {LIVE_READINGS_CTE}
SELECT id AS reading_id, point_id, observed_at,
    lag(cluster_id) OVER (PARTITION BY point_id ORDER BY observed_at, id) AS from_id,
    cluster_id AS to_id
FROM labeled WHERE point_id IS NOT NULL AND observed_at IS NOT NULL QUALIFY from_id <> to_id"""

STREAM_UNCOVERED_READINGS = f"""
WITH RECURSIVE {LEADERS_CTE}, {READINGS_CTE},
best AS (
    SELECT r.id, unnest(min({{'distance': list_distance(r.v, l.v), 'canopy_id': l.id}}))
    FROM readings r, leaders l GROUP BY r.id)
SELECT id AS reading_id, canopy_id, distance FROM readings LEFT JOIN best USING (id)
WHERE distance IS NULL OR distance > 30"""
