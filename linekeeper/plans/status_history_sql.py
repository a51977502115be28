"""DuckDB SQL equivalents of the status history jobs."""

from linekeeper.plans.common_sql import KEY, REPORTS_CTE, STORED_SERVICES_CTE

_PERIODS_CTE = f"""{REPORTS_CTE},
compared AS (
    SELECT *, row_number() OVER days > 1
              AND cod_estado IS DISTINCT FROM lag(cod_estado) OVER days AS is_change
    FROM daily WINDOW days AS (PARTITION BY {KEY} ORDER BY file_date)
),
periods AS (
    SELECT {KEY}, cod_estado, min(file_date) AS valid_from, count(*) AS n_reports
    FROM (
        SELECT *, sum(is_change::INTEGER) OVER (PARTITION BY {KEY} ORDER BY file_date) AS period_no
        FROM compared
    )
    GROUP BY {KEY}, cod_estado, period_no
),
history AS (
    SELECT *, lead(valid_from) OVER later AS valid_to, lead(cod_estado) OVER later AS next_estado
    FROM periods WINDOW later AS (PARTITION BY {KEY} ORDER BY valid_from)
)"""

SERVICE_STATUS_HISTORY = f"""
WITH {_PERIODS_CTE}
SELECT {KEY}, valid_from, valid_to, cod_estado, n_reports FROM history
"""

SERVICE_STATUS_TRANSITIONS = f"""
WITH {_PERIODS_CTE}
SELECT cod_estado AS from_estado, next_estado AS to_estado, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY cod_estado) AS move_share,
       avg(valid_to - valid_from) AS mean_days, median(valid_to - valid_from) AS median_days
FROM history WHERE valid_to IS NOT NULL GROUP BY cod_estado, next_estado
"""

FLAPPING_SERVICES = f"""
WITH {_PERIODS_CTE},
changes AS (SELECT * FROM compared WHERE is_change),
spans AS (
    SELECT {KEY}, opening.file_date AS window_start, count(*) AS n_changes,
           count(*) FILTER (other.file_date - opening.file_date BETWEEN 0 AND 13) AS peak_changes
    FROM changes opening JOIN changes other USING ({KEY}) GROUP BY ALL
)
SELECT {KEY}, peak_changes, window_start, n_changes FROM spans WHERE peak_changes >= 4
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY peak_changes DESC, window_start) = 1
"""

DAILY_STATUS_CENSUS = f"""
WITH {REPORTS_CTE}, {STORED_SERVICES_CTE},
standing AS (
    SELECT file_date, if(r.line_id IS NULL, s.cod_estado, r.cod_estado) AS today,
           lag(today, 1, s.cod_estado) OVER (
               PARTITION BY cod_sistema, cod_cliente, stored_cuenta, stored_servicio
               ORDER BY file_date) AS yesterday
    FROM (SELECT *, unnest((SELECT list(DISTINCT file_date) FROM valid)) AS file_date FROM stored) s
    ASOF LEFT JOIN daily r USING ({KEY}, file_date)
)
SELECT file_date, cod_estado, count(*) FILTER (present) AS n_services,
       count(*) FILTER (present AND moved) AS n_entered, count(*) FILTER (NOT present) AS n_left
FROM (
    SELECT file_date, today AS cod_estado, true AS present,
           today IS DISTINCT FROM yesterday AS moved
    FROM standing
    UNION ALL
    SELECT file_date, yesterday, false, true FROM standing WHERE today IS DISTINCT FROM yesterday
)
GROUP BY ALL
"""
