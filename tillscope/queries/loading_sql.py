"""DuckDB reference SQL for the ``loading`` queries that can be expressed in SQL."""

FILE_MANIFEST = """
    SELECT feed, market_id, file_name,
        row_number() OVER (PARTITION BY feed, market_id ORDER BY file_name) AS file_no,
        octet_length(content) AS size_bytes,
        sha256(content) AS sha256,
        nullif(min(file_name) OVER (PARTITION BY feed, market_id, content), file_name) AS copy_of
    FROM (SELECT 'levels' AS feed, * FROM level_files UNION ALL SELECT 'rates', * FROM rate_files)"""
