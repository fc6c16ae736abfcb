"""DuckDB SQL fragments shared by the reference queries.

The queries implement each rule as simply as possible, ignoring performance, so that they provide
an independent check on the Spark jobs. Each CTE fragment holds one or more ``WITH`` subqueries.
"""

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def is_vector(column: str, width: int = 8) -> str:
    """Return a predicate checking that ``column`` holds exactly ``width`` finite numbers."""
    finite_values = f"list_filter({column}, lambda x: isfinite(x))"
    return f"(len({column}) = {width} AND len({finite_values}) = {width})"


def is_decimal(field: str) -> str:
    """Return a predicate checking that ``field`` parses as a finite decimal number."""
    is_finite = f"isfinite(try_cast({field} AS double))"
    return f"coalesce(regexp_full_match({field}, '{DECIMAL_PATTERN}') AND {is_finite}, false)"


def model(name: str, width: int = 8) -> str:
    """Return a CTE, named after the model, that selects its valid centers."""
    predicate = f"model_name = '{name}' AND {is_vector('center', width)}"
    return f'"{name}" AS MATERIALIZED (SELECT cluster_id, center FROM centers WHERE {predicate})'


def labeled(name: str, source: str, centers: str) -> str:
    """Return a CTE that adds the nearest center's ``cluster_id`` and ``distance`` to each row.

    ``source`` must have the columns ``id`` and ``v``.
    """
    return f"""{name} AS (
        SELECT r.*, c.cluster_id, list_distance(r.v, c.center) AS distance
        FROM {source} r, "{centers}" c
        QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY distance, c.cluster_id) = 1)"""


def leaders(name: str, source: str, t2: str = "20") -> str:
    """Return CTEs that greedily select the leaders of each ``shard`` in ``source``.

    Each step picks the remaining row with the lowest id and removes all rows closer than ``t2``.
    """
    return f"""{name}_pool AS (
        SELECT shard, id, v FROM {source}
        UNION ALL
        SELECT shard, id, v
        FROM (SELECT *, arg_min(v, id) OVER (PARTITION BY shard) AS first FROM {name}_pool)
        WHERE list_distance(v, first) >= {t2}),
    {name}_stays AS (SELECT shard, id, count(*) AS steps FROM {name}_pool GROUP BY ALL),
    {name} AS MATERIALIZED (
        SELECT r.*
        FROM (SELECT shard, min(id) AS id FROM {name}_stays GROUP BY shard, steps) f
        JOIN {source} r ON r.id = f.id AND r.shard IS NOT DISTINCT FROM f.shard)"""


def members(
    name: str, source: str, leaders_table: str, t1: str = "30", t2: str = "20"
) -> str:
    """Return a CTE of ``source`` memberships: ``shard``, ``canopy_id``, ``id``, ``distance``."""
    return f"""{name} AS MATERIALIZED (
        SELECT * FROM (
            SELECT r.shard, l.id AS canopy_id, r.id, list_distance(r.v, l.v) AS distance
            FROM {source} r JOIN {leaders_table} l ON r.shard IS NOT DISTINCT FROM l.shard)
        WHERE distance <= {t1}
        WINDOW own AS (PARTITION BY shard, id)
        QUALIFY CASE WHEN min(distance) OVER own = 0 THEN distance = 0
                     ELSE canopy_id <= min(canopy_id) FILTER (distance < {t2}) OVER own END)"""


def text_points(table: str, separator: str, width: int) -> str:
    """Return the CTEs ``lines`` (with ``fields`` and ``is_point``) and ``parsed`` (valid rows)."""
    numeric_fields = f"list_filter(fields, lambda f: {is_decimal('f')})"
    return f"""lines AS (
        SELECT *, len(fields) = {width} AND len({numeric_fields}) = {width} AS is_point
        FROM (SELECT *, string_split(rtrim(line, {separator}), {separator}) AS fields
              FROM {table})),
    parsed AS MATERIALIZED (
        SELECT file_id, (file_id, line_no) AS id, try_cast(fields AS double[]) AS v
        FROM lines WHERE is_point)"""


DIMS_CTE = "dims AS (SELECT range::int AS dim FROM range(8))"

POINTS_CTE = f"""usable AS MATERIALIZED (
    SELECT point_id AS id, features AS v, 0 AS shard, store_id, batch_id
    FROM points WHERE {is_vector("features")})"""

READINGS_CTE = f"""readings AS MATERIALIZED (
    SELECT DISTINCT reading_id AS id, features AS v, point_id,
        make_timestamp(epoch_us(observed_at)) AS observed_at,
        make_timestamp(epoch_us(received_at)) AS received_at
    FROM point_feed WHERE {is_vector("features")})"""

DEDUPLICATED_POINTS_CTE = f"""{POINTS_CTE}, collapsed AS MATERIALIZED (
    SELECT min(id) AS id, v, arg_min(batch_id, id) AS shard, count(*) AS weight
    FROM usable GROUP BY v)"""

LIVE_POINTS_CTE = (
    f"{POINTS_CTE}, {model('live')}, {labeled('labeled', 'usable', 'live')}"
)

LIVE_READINGS_CTE = (
    f"{READINGS_CTE}, {model('live')}, {labeled('labeled', 'readings', 'live')}"
)

LEADERS_CTE = f"{POINTS_CTE}, {leaders('leaders', 'usable')}"

MEMBERS_CTE = f"{LEADERS_CTE}, {members('members', 'usable', 'leaders')}"

TSV_POINTS_CTE = text_points("tsv_lines", "chr(9)", 13)
