"""DuckDB reference queries for the jobs in :mod:`understory.llm.jobs` that SQL can express."""

ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS largest_id
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= 1000 AND page_id < largest_id, largest_id, NULL) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring"""
