"""DuckDB reference queries for the jobs in :mod:`understory.plans.features`."""

from understory.plans.common_sql import DEDUPLICATED_POINTS_CTE, is_decimal
from understory.plans.files_sql import ATTRIBUTES_CTE

FIELDS_CTE = rf"""{ATTRIBUTES_CTE}, fields AS (
    SELECT profile_id, name AS attribute, position, flatten = 1 AS categorical,
        nullif(nullif(string_split(line, chr(9))[position + 1], ''), '\N') AS raw_value
    FROM profile_lines, attributes WHERE in_lookup AND flag = 1),
levels AS (
    SELECT attribute, raw_value AS level, count(*) AS n
    FROM fields WHERE categorical AND raw_value IS NOT NULL GROUP BY ALL)"""

SELECT_FLAGGED_ATTRIBUTES = f"WITH {FIELDS_CTE} SELECT * FROM fields"

CATEGORY_VOCABULARY = f"""
WITH {FIELDS_CTE},
named AS (SELECT *, attribute || '_' || replace(level, ' ', '_') AS column_name FROM levels)
SELECT attribute, level,
    (row_number() OVER (PARTITION BY attribute ORDER BY level) - 1)::int AS level_index,
    column_name, n, count(*) OVER (PARTITION BY column_name) > 1 AS clash
FROM named"""

FLATTEN_CATEGORICALS = """
WITH cells AS (
    SELECT o_orderkey, 'o_orderpriority' AS attribute, o_orderpriority AS value FROM orders
    UNION ALL SELECT o_orderkey, 'o_orderstatus', o_orderstatus FROM orders),
levels AS (SELECT DISTINCT attribute, value AS level FROM cells WHERE value IS NOT NULL)
SELECT o_orderkey, attribute, level, attribute || '_' || replace(level, ' ', '_') AS column_name,
    (value IS NOT DISTINCT FROM level)::int AS indicator
FROM cells JOIN levels USING (attribute)"""

ASSEMBLE_PROFILE_VECTORS = f"""
WITH {FIELDS_CTE}
SELECT profile_id,
    list(CASE WHEN categorical THEN (raw_value IS NOT DISTINCT FROM level)::double
              ELSE try_cast(raw_value AS double) END ORDER BY position, level)
        FILTER (NOT categorical OR level IS NOT NULL) AS features
FROM fields LEFT JOIN levels USING (attribute)
GROUP BY profile_id HAVING bool_and(categorical OR {is_decimal("raw_value")})"""

ASSEMBLE_TABLE_VECTORS = """
SELECT l_orderkey, l_linenumber, [l_quantity, l_discount, l_tax] AS features FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_tax)"""

INTEGER_BUCKETS = """
WITH checked AS (
    SELECT *, features IS NULL
        OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR x < 0)) > 0 AS rejected
    FROM points)
SELECT point_id,
    list_transform(CASE WHEN NOT rejected THEN features END, lambda x:
        least(CASE WHEN x - floor(x) < 0.5 THEN floor(x) ELSE ceil(x) END, 2147483647)::int
    ) AS buckets,
    rejected
FROM checked"""

DISTINCT_POINTS = f"""
WITH {DEDUPLICATED_POINTS_CTE} SELECT id AS point_id, v AS features, weight FROM collapsed"""
