"""DuckDB SQL equivalents of the run settings and run log jobs."""

from linekeeper.plans.common_sql import WHITESPACE

PARSE_RUN_SETTINGS = f"""
SELECT run_id,
       CASE WHEN time_out IS NULL THEN 0
            WHEN regexp_full_match(trim(time_out, {WHITESPACE}), '[+-]?[0-9]+')
            THEN try_cast(trim(time_out, {WHITESPACE}) AS INTEGER) END AS time_out_ms,
       CASE translate(trim(coalesce(send_excel_file, 'false'), {WHITESPACE}),
                      'TRUEFALS', 'truefals')
            WHEN 'true' THEN true WHEN 'false' THEN false END AS send_workbook,
       time_out_ms IS NOT NULL AND send_workbook IS NOT NULL
           AND remote_dir || local_dir || remote_files IS NOT NULL AS settings_ok
FROM load_runs
"""

NOTIFICATION_RECIPIENTS = f"""
WITH lists AS (
    SELECT run_id, unnest(['to', 'cc', 'bcc']) AS list_name,
           string_split(unnest([emails_to, emails_cc, emails_bcc]), ',') AS items
    FROM load_runs
)
SELECT run_id, list_name,
       (row_number() OVER (PARTITION BY run_id, list_name ORDER BY place))::INTEGER AS item_no,
       address
FROM (
    SELECT *, trim(unnest(items), {WHITESPACE}) AS address, generate_subscripts(items, 1) AS place
    FROM lists
)
WHERE address <> ''
"""

FILE_ARRIVAL_TIMES = """
SELECT run_id, CASE WHEN contains(path, 'TRAN_DEUDA') THEN 'debt'
                    WHEN contains(path, 'MASTER_SERVICIO') THEN 'service' END AS kind,
       count(*) AS n_polls, count(*) FILTER (found) AS n_found,
       min(polled_at) FILTER (found) AS first_seen, max(polled_at) FILTER (found) AS last_seen
FROM (SELECT run_id, unnest(polls, recursive := true) FROM load_runs)
WHERE kind IS NOT NULL AND polled_at IS NOT NULL GROUP BY ALL
"""

STAGE_DURATIONS = """
WITH stamps AS (
    SELECT run_id, started_at, unnest(range(5)) AS place,
           unnest(['wait', 'download', 'unzip', 'debt', 'service']) AS stage,
           unnest([download_start, download_end, sql1_start, sql1_end, sql2_end]) AS end_at
    FROM load_runs
),
stages AS (
    SELECT run_id, stage,
           coalesce(lag(end_at) OVER (PARTITION BY run_id ORDER BY place), started_at) AS start_at,
           end_at, (epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS secs
    FROM stamps WHERE end_at IS NOT NULL
)
SELECT *, median(secs) OVER (PARTITION BY stage) AS median_secs FROM stages
"""

APPEND_FAILURE_LOG = """
SELECT run_id,
       CASE WHEN download_start IS NULL THEN 'wait' WHEN download_end IS NULL THEN 'download'
            WHEN sql1_start IS NULL THEN 'unzip' WHEN sql1_end IS NULL THEN 'debt'
            WHEN sql2_end IS NULL THEN 'service' ELSE 'report' END AS stage,
       error_at, coalesce(error_text, '') AS message,
       strftime(error_at, '%I:%M:%S:%g') || ' Error: ' || message AS log_line
FROM load_runs WHERE error_at IS NOT NULL
"""

RUN_OUTAGES = """
WITH runs AS (
    SELECT *, row_number() OVER in_order AS place, lead(sql2_end) OVER in_order AS next_end
    FROM (SELECT *, regexp_replace(remote_dir, '/$', '') AS folder FROM load_runs)
    WHERE folder IS NOT NULL WINDOW in_order AS (PARTITION BY folder ORDER BY started_at, run_id)
),
unfinished AS (
    SELECT *, place - row_number() OVER (PARTITION BY folder ORDER BY place) AS outage
    FROM runs WHERE sql2_end IS NULL
)
SELECT arg_min(run_id, place) AS first_run_id, folder, min(started_at) AS began_at,
       count(*) AS n_runs, count(error_at) AS n_errors, max(next_end) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS outage_secs
FROM unfinished GROUP BY folder, outage
"""
