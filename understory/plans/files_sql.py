"""DuckDB reference queries for the jobs in :mod:`understory.plans.files`."""

from understory.plans.common_sql import TSV_POINTS_CTE, labeled, model, text_points

ATTRIBUTES_CTE = """attributes AS (
    SELECT line_no AS position, f[1] AS name, try_cast(f[2] AS int) AS flag,
        try_cast(f[3] AS int) AS flatten,
        line_no = max(line_no) OVER (PARTITION BY f[1]) AS in_lookup
    FROM (SELECT line_no, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
          FROM attribute_lines)
    WHERE f[1] <> '' AND f[2] IN ('0', '1') AND f[3] IN ('0', '1'))"""

READ_TSV_POINTS = f"WITH {TSV_POINTS_CTE} SELECT file_id, v AS features FROM parsed"

READ_CSV_POINTS = f"""
WITH {text_points("csv_lines", "','", 2)} SELECT file_id, v AS features FROM parsed"""

AUDIT_TSV_FILES = f"""
WITH {TSV_POINTS_CTE}
SELECT file_id, count(*) AS n_lines,
    count(*) FILTER (is_point) AS n_points,
    count(*) FILTER (fields = ['']) AS n_blank,
    count(*) FILTER (fields <> [''] AND len(fields) <> 13) AS n_wrong_width,
    count(*) FILTER (len(fields) = 13 AND NOT is_point) AS n_bad_number,
    min(line_no) FILTER (NOT is_point) AS first_bad_line
FROM lines GROUP BY file_id"""

SCORE_TSV_FILES = f"""
WITH {TSV_POINTS_CTE}, {model("export", 13)}, {labeled("labeled", "parsed", "export")}
SELECT file_id, cluster_id, count(*) AS n, sum(distance * distance) AS cost
FROM labeled GROUP BY ALL"""

EXPORT_MODEL_CENTERS = """
WITH usable AS (
    SELECT *, (count(*) OVER (PARTITION BY model_name))::int AS k FROM centers
    WHERE len(center) > 0 AND len(list_filter(center, lambda x: isfinite(x))) = len(center))
SELECT file_format, model_name, cluster_id, (generate_subscripts(center, 1) - 1)::int AS dim,
    unnest(center) AS value, k
FROM usable, (VALUES ('parquet'), ('tsv')) formats(file_format)"""

READ_ATTRIBUTE_METADATA = f"WITH {ATTRIBUTES_CTE} SELECT * FROM attributes"
