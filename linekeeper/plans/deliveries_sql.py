"""DuckDB SQL reference queries for the file jobs that do not extract archives."""

ROUTE_PARTNER_FILES = """
SELECT file_id, string_split(path, '/')[-1] AS file_name,
       CASE WHEN contains(path, 'TRAN_DEUDA') THEN 'debt'
            WHEN contains(path, 'MASTER_SERVICIO') THEN 'service' ELSE 'other' END AS kind,
       if(ends_with(file_name, '.zip'), replace(file_name, '.zip', '.txt'), NULL) AS text_name,
       (row_number() OVER versions)::INTEGER AS version_no,
       lead(file_id) OVER versions IS NULL AS is_newest
FROM partner_files WINDOW versions AS (PARTITION BY path ORDER BY mtime, file_id)
"""

STALE_DELIVERIES = """
SELECT file_id, path, first(file_id) OVER copies AS original_file_id,
       (mtime::DATE - (first(mtime) OVER copies)::DATE)::INTEGER AS days_later
FROM partner_files WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY regexp_extract(path, '(?s).*/'), content ORDER BY mtime, file_id)
QUALIFY path <> first(path) OVER copies
"""
