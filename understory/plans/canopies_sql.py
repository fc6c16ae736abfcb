"""DuckDB reference queries for the jobs in :mod:`understory.plans.canopies`."""

from understory.plans.common_sql import (
    DEDUPLICATED_POINTS_CTE,
    DIMS_CTE,
    LEADERS_CTE,
    MEMBERS_CTE,
    POINTS_CTE,
    READINGS_CTE,
    is_vector,
    leaders,
    members,
)

TWO_LEVEL_LEADERS_CTE = f"""{DEDUPLICATED_POINTS_CTE}, {leaders("locals", "collapsed")},
pooled AS (SELECT 0 AS shard, id, v FROM locals), {leaders("globals", "pooled")},
{members("merged", "pooled", "globals")}"""

CANOPY_CENTERS = (
    f"WITH RECURSIVE {LEADERS_CTE} SELECT id AS canopy_id, v AS center FROM leaders"
)

CANOPY_MEMBERS = f"WITH RECURSIVE {MEMBERS_CTE} SELECT canopy_id, id AS point_id, distance FROM members"

EMBEDDING_CANOPIES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT 0 AS shard, vec_id AS id, embedding::double[] AS v
    FROM embeddings WHERE {is_vector("embedding", 64)}),
{leaders("leaders", "usable", "1.30")}, {members("members", "usable", "leaders", "1.35", "1.30")}
SELECT canopy_id, id AS vec_id, distance FROM members"""

LOCAL_CANOPIES = f"""
WITH RECURSIVE {POINTS_CTE}, stores AS (SELECT store_id AS shard, id, v FROM usable),
{leaders("leaders", "stores")}, {members("members", "stores", "leaders")}
SELECT shard AS store_id, canopy_id, id AS point_id FROM members"""

MERGE_CANOPY_CENTERS = f"""
WITH RECURSIVE {TWO_LEVEL_LEADERS_CTE}
SELECT canopy_id, id AS local_canopy_id, locals.shard AS batch_id FROM merged JOIN locals USING (id)
"""

MERGED_CANOPY_MEMBERS = f"""
WITH RECURSIVE {TWO_LEVEL_LEADERS_CTE}, {members("members", "collapsed", "locals")}
SELECT DISTINCT g.id AS canopy_id, p.id AS point_id, list_distance(p.v, g.v) AS distance
FROM globals g
JOIN merged ON merged.canopy_id = g.id
JOIN members ON members.canopy_id = merged.id
JOIN collapsed c ON c.id = members.id
JOIN usable p ON p.v = c.v"""

CANOPY_SUMMARY = f"""
WITH RECURSIVE {MEMBERS_CTE}, {DIMS_CTE},
marked AS (SELECT *, count(*) OVER (PARTITION BY id) = 1 AS exclusive FROM members)
SELECT canopy_id, dim, avg(v[dim + 1]) AS value, count(*) AS n,
    count(*) FILTER (exclusive) AS n_exclusive, max(distance) AS radius
FROM marked JOIN usable USING (id), dims GROUP BY canopy_id, dim"""

CANOPY_OVERLAPS = f"""
WITH RECURSIVE {MEMBERS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY canopy_id) AS size FROM members)
SELECT a.canopy_id AS canopy_a, b.canopy_id AS canopy_b, count(*) AS n_shared,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.id = b.id AND a.canopy_id < b.canopy_id GROUP BY 1, 2"""

CANOPY_RADIUS_SWEEP = f"""
WITH RECURSIVE {POINTS_CTE},
radii AS (
    SELECT DISTINCT [t1, t2] AS shard FROM run_requests WHERE isfinite(t1) AND t1 > t2 AND t2 > 0),
copies AS MATERIALIZED (SELECT radii.shard, id, v FROM radii, usable),
{leaders("leaders", "copies", "shard[2]")},
{members("members", "copies", "leaders", "shard[1]", "shard[2]")},
sizes AS (SELECT shard, count(*) AS n FROM members GROUP BY shard, canopy_id),
shared AS (SELECT shard FROM members GROUP BY shard, id HAVING count(*) > 1)
SELECT shard[1] AS t1, shard[2] AS t2, count(n) AS n_canopies,
    coalesce(sum(n), 0)::bigint AS n_memberships, coalesce(max(n), 0) AS largest,
    count(*) FILTER (n = 1) AS n_singletons,
    (SELECT count(*) FROM shared WHERE shared.shard = radii.shard) AS n_overlapping
FROM radii LEFT JOIN sizes USING (shard) GROUP BY radii.shard"""

EXTEND_CANOPIES = f"""
WITH RECURSIVE {POINTS_CTE}, {READINGS_CTE},
arrivals AS (SELECT 0 AS shard, [1, id] AS id, v FROM readings),
everything AS MATERIALIZED (SELECT shard, [0, id] AS id, v FROM usable UNION ALL FROM arrivals),
{leaders("leaders", "everything")}, {members("members", "arrivals", "leaders")}
SELECT id[2] AS reading_id, canopy_id[1] = 1 AS is_new, canopy_id[2] AS canopy_id, distance
FROM members"""
