"""Expected results of the run-log queries, stated as DuckDB SQL over the source tables.

The session running them uses the UTC time zone.
"""

from __future__ import annotations

DAG_RUN_COLUMNS = (
    ("id", "bigint"),
    ("dag_id", "string"),
    ("run_id", "string"),
    ("run_type", "string"),
    ("state", "string"),
    ("execution_date", "timestamp"),
    ("data_interval_start", "timestamp"),
    ("data_interval_end", "timestamp"),
    ("start_date", "timestamp"),
    ("end_date", "timestamp"),
    ("external_trigger", "boolean"),
    ("conf", "string"),
)


def _utc_text_trimmed(column: str) -> str:
    """DuckDB: UTC 'yyyy-MM-dd HH:mm:ss' plus the non-zero fraction without trailing zeros."""
    frac = f"(epoch_us({column}) % 1000000)"
    return (
        f"CASE WHEN {column} IS NULL THEN NULL ELSE strftime({column}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END END"
    )


def _long_form(relation: str) -> str:
    parts = []
    for name, type_name in DAG_RUN_COLUMNS:
        value = _utc_text_trimmed(name) if type_name == "timestamp" else f"CAST({name} AS VARCHAR)"
        parts.append(f"SELECT id, '{name}' AS key, '{type_name}' AS type, {value} AS value FROM {relation}")
    return "\nUNION ALL\n".join(parts)


LATEST_RUN_PER_DAG_SQL = """
SELECT id, dag_id, run_id, run_type, state, execution_date, data_interval_start,
       data_interval_end, start_date, end_date, external_trigger, conf
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dag_id ORDER BY execution_date DESC, run_id DESC, id DESC) AS rn
    FROM dag_runs
) WHERE rn = 1
"""

RUN_RECORD_TO_LONG_SQL = _long_form("dag_runs")

LATEST_RUN_AS_LONG_SQL = f"""
WITH latest AS ({LATEST_RUN_PER_DAG_SQL})
{_long_form("latest")}
"""

RUN_ALERTS_SQL = """
SELECT attempt_id,
       CASE state WHEN 'failed' THEN 'failure' ELSE 'success' END AS kind,
       CASE state WHEN 'failed' THEN 'Airflow Failed!' ELSE 'Airflow Success Notification!' END AS subject,
       CASE state
           WHEN 'failed' THEN 'Dag: ' || dag_id || ' | Task: ' || task_id || ' | Log URL: ' || log_url
           ELSE 'DAG: ' || dag_id || ' | Task: ' || task_id || ' | Execution Date: '
                || strftime(execution_date, '%Y-%m-%d %H:%M:%S')
       END AS message
FROM task_instances
WHERE state IN ('failed', 'success')
"""

CONF_JSON_DECODE_SQL = """
SELECT id,
       json_extract_string(CASE WHEN ok THEN conf END, '$.nama') AS nama,
       json_extract_string(CASE WHEN ok THEN conf END, '$.divisi') AS divisi,
       json_extract_string(CASE WHEN ok THEN conf END, '$.datetime') AS datetime
FROM (
    SELECT id, conf,
           coalesce(CASE WHEN json_valid(conf) THEN json_type(conf) = 'OBJECT' END, false) AS ok
    FROM dag_runs
)
"""

CONF_JSON_ENCODE_SQL = """
SELECT id, CAST(json_object(
    'dag_id', dag_id,
    'run_id', run_id,
    'state', state,
    'execution_date', strftime(execution_date, '%Y-%m-%dT%H:%M:%S.%gZ'),
    'end_date', strftime(end_date, '%Y-%m-%dT%H:%M:%S.%gZ')) AS VARCHAR) AS json
FROM dag_runs
"""

UPSTREAM_READINESS_SQL = """
WITH s AS (
    SELECT dag_id, run_id, execution_date,
           'sensor_sleep_' || substr(dag_id, length('sensor_dag_') + 1) AS upstream_dag_id,
           date_trunc('minute', execution_date) AS m
    FROM dag_runs WHERE starts_with(dag_id, 'sensor_dag_')
),
ok AS (
    SELECT DISTINCT dag_id, execution_date FROM dag_runs
    WHERE starts_with(dag_id, 'sensor_sleep_') AND state = 'success'
)
SELECT *, current_ready AND prev_ready AS ready FROM (
    SELECT dag_id, run_id, execution_date, upstream_dag_id,
           EXISTS (SELECT 1 FROM ok WHERE ok.dag_id = s.upstream_dag_id AND ok.execution_date = s.m) AS current_ready,
           EXISTS (SELECT 1 FROM ok WHERE ok.dag_id = s.upstream_dag_id
                   AND ok.execution_date = s.m - INTERVAL 2 MINUTE) AS prev_ready
    FROM s
) flags
"""

DEADLINE_STATUS_SQL = """
WITH mon AS (
    SELECT dag_id, run_id, execution_date, start_date,
           'potential_market_' || substr(dag_id, length('market_monitor_') + 1) AS up
    FROM dag_runs WHERE starts_with(dag_id, 'market_monitor_') AND start_date IS NOT NULL
),
fin AS (
    SELECT dag_id, execution_date, min(end_date) AS upstream_finished
    FROM dag_runs WHERE starts_with(dag_id, 'potential_market_') AND state = 'success'
    GROUP BY dag_id, execution_date
),
lim AS (SELECT * FROM (VALUES (60), (300), (1200)) t(limit_seconds))
SELECT mon.dag_id, mon.run_id, mon.execution_date, CAST(lim.limit_seconds AS INTEGER) AS limit_seconds,
       fin.upstream_finished,
       CASE WHEN fin.upstream_finished IS NOT NULL
                 AND epoch_us(fin.upstream_finished) <= epoch_us(mon.start_date) + lim.limit_seconds * 1000000
            THEN 'met' ELSE 'timed_out' END AS status
FROM mon
LEFT JOIN fin ON fin.dag_id = mon.up AND fin.execution_date = mon.execution_date
CROSS JOIN lim
"""

TASK_ATTEMPT_SUMMARY_SQL = """
SELECT dag_id, task_id, run_id, map_index, attempts, attempts > 1 AS retried,
       state AS final_state, last_try, total_duration
FROM (
    SELECT *,
           row_number() OVER w_last AS rn,
           CAST(count(*) OVER w AS BIGINT) AS attempts,
           max(try_number) OVER w AS last_try,
           sum(duration) OVER w AS total_duration
    FROM task_instances
    WINDOW w AS (PARTITION BY dag_id, task_id, run_id, map_index),
           w_last AS (PARTITION BY dag_id, task_id, run_id, map_index ORDER BY try_number DESC, attempt_id DESC)
) WHERE rn = 1
"""

SENSOR_WAIT_SECONDS_SQL = """
WITH s AS (
    SELECT dag_id, run_id, execution_date, start_date AS sensor_started,
           'sensor_sleep_' || substr(dag_id, length('sensor_dag_') + 1) AS upstream_dag_id,
           date_trunc('minute', execution_date) AS m
    FROM dag_runs WHERE starts_with(dag_id, 'sensor_dag_')
),
fin AS (
    SELECT dag_id, execution_date, min(end_date) AS upstream_finished
    FROM dag_runs WHERE starts_with(dag_id, 'sensor_sleep_') AND state = 'success'
    GROUP BY dag_id, execution_date
)
SELECT s.dag_id, s.run_id, s.execution_date, s.upstream_dag_id, fin.upstream_finished, s.sensor_started,
       (epoch_us(s.sensor_started) - epoch_us(fin.upstream_finished)) / 1000000.0 AS wait_seconds
FROM s LEFT JOIN fin ON fin.dag_id = s.upstream_dag_id AND fin.execution_date = s.m
"""
