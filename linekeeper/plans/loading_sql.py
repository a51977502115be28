"""DuckDB SQL equivalents of the load steps that do not require archive extraction."""

from linekeeper.plans.common_sql import EXPECTED_FILES_CTE

EXPAND_FILE_TEMPLATES = rf"""
WITH {EXPECTED_FILES_CTE}
SELECT run_id, file_no, file_name, remote_path,
       local_dir || if(ends_with(local_dir, '\'), '', '\')
           || replace(file_name, '.zip', '.txt') AS text_path,
       ends_with(file_name, '.zip') AS zipped
FROM expected
"""

INPUT_READINESS = f"""
WITH {EXPECTED_FILES_CTE}
SELECT run_id, count(file_no) AS n_expected, count(*) FILTER (missing) AS n_missing,
       first(file_name ORDER BY file_no) FILTER (missing) AS first_missing,
       n_expected > 0 AND n_missing = 0 AS ready,
       if(ready, greatest(r.started_at, max(arrived_at)), NULL) AS ready_at
FROM load_runs r LEFT JOIN awaited USING (run_id) GROUP BY run_id, r.started_at
"""
