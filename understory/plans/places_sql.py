"""DuckDB reference queries for the jobs in :mod:`understory.plans.places`."""

from understory.plans.common_sql import is_vector

PLACES_CTE = f"""usable AS MATERIALIZED (
    SELECT place_id AS id, kind, coords AS v FROM places WHERE {is_vector("coords", 2)}),
homes AS (SELECT id AS home_id, v FROM usable WHERE kind = 'home'),
hubs AS (SELECT min(id) AS hub_id, v AS hub FROM usable WHERE kind = 'hub' GROUP BY v),
positions AS MATERIALIZED (SELECT min(id) AS id, v, count(*) AS weight FROM usable GROUP BY v)"""

LINKS_CTE = f"""{PLACES_CTE}, links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM positions a, positions b WHERE list_distance(a.v, b.v) < 3)"""

# A position becomes a leader once no lower-id neighbor remains in the candidate pool. The leader
# and its neighbors are then removed from the pool.
PLACE_CANOPY_CENTERS = f"""
WITH RECURSIVE {LINKS_CTE},
pool AS (
    SELECT id, false AS leads FROM positions
    UNION ALL (
        WITH waiting AS (SELECT id FROM pool WHERE NOT leads),
        winners AS (
            SELECT id FROM links WHERE id IN (FROM waiting) AND other IN (FROM waiting)
            GROUP BY id HAVING min(other) = id)
        SELECT id, true FROM winners
        UNION ALL
        SELECT id, false FROM waiting
        WHERE id NOT IN (SELECT other FROM links JOIN winners USING (id)))),
owners AS (
    SELECT id, min(other) AS canopy_id FROM links
    WHERE other IN (SELECT id FROM pool WHERE leads) GROUP BY id)
SELECT canopy_id, sum(weight)::bigint AS n_owned FROM owners JOIN positions USING (id) GROUP BY 1"""

PLACE_HUB_RADIUS_JOIN = f"""
WITH {PLACES_CTE}
SELECT hub_id, home_id, list_distance(v, hub) AS distance FROM homes, hubs WHERE distance <= 7"""

PLACE_NEAREST_HUB = f"""
WITH {PLACES_CTE},
best AS (
    SELECT home_id, unnest(min({{'distance': list_distance(v, hub), 'hub_id': hub_id}}))
    FROM homes, hubs GROUP BY home_id)
SELECT home_id, hub_id, distance FROM homes LEFT JOIN best USING (home_id)"""

PLACE_NEAREST_NEIGHBORS = f"""
WITH {PLACES_CTE},
best AS (
    SELECT a.id, min({{'distance': list_distance(a.v, b.v), 'id': b.id}}, 5) AS five
    FROM positions a JOIN positions b ON a.id <> b.id GROUP BY a.id),
ranked AS (SELECT id, generate_subscripts(five, 1)::int AS rank, unnest(five) AS found FROM best)
SELECT id AS place_id, rank, found.id AS neighbor_id, found.distance AS distance FROM ranked"""

PLACE_LINKED_GROUPS = f"""
WITH RECURSIVE {LINKS_CTE},
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other),
named AS (SELECT v, min(origin) AS group_id FROM reached JOIN positions USING (id) GROUP BY v)
SELECT id AS place_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM usable JOIN named USING (v)"""
