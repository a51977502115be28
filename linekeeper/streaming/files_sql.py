"""DuckDB reference query for the final result of the readiness stream."""

from linekeeper.plans.common_sql import EXPECTED_FILES_CTE

STREAM_INPUT_READINESS = f"""
WITH {EXPECTED_FILES_CTE}
SELECT run_id, count(DISTINCT remote_path) AS n_files,
       greatest(started_at, max(arrived_at)) AS ready_at,
       (epoch_us(ready_at) - epoch_us(started_at)) / 1e6 AS wait_secs
FROM awaited GROUP BY run_id, started_at HAVING NOT bool_or(missing)
"""
