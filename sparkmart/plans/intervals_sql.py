"""Expected results of the interval queries, stated as DuckDB SQL over the source tables.

Intervals are computed here from epoch microseconds (and, for the Friday schedule,
from the week's Monday), independently of the tick arithmetic the jobs use.
"""

from __future__ import annotations

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def _periodic_totals(period_us: int, offset_us: int) -> str:
    start = f"(({'epoch_us(end_date)'} - {offset_us}) // {period_us}) * {period_us} + {offset_us}"
    return f"""
SELECT to_timestamp((k) / 1000000) AS window_start,
       to_timestamp((k + {period_us}) / 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS attempts,
       sum(duration) AS total_duration
FROM (SELECT {start} AS k, duration FROM task_instances WHERE end_date IS NOT NULL)
GROUP BY k
"""


INTERVAL_TOTALS_MINUTELY_SQL = _periodic_totals(MINUTE_US, 0)
INTERVAL_TOTALS_DAILY_0700_JAKARTA_SQL = _periodic_totals(DAY_US, 0)
INTERVAL_TOTALS_DAILY_0930_JAKARTA_SQL = _periodic_totals(DAY_US, 9_000_000_000)

# Fridays 09:15 to 21:15 every two hours: the first tick of a week sits 4 days, 9 hours
# and 15 minutes after Monday 00:00; ticks follow every 2 hours, 7 per Friday.
INTERVAL_TOTALS_FRIDAY_TWO_HOURLY_SQL = """
WITH t AS (
    SELECT end_date, duration,
           epoch_us(date_trunc('week', end_date)) AS monday,
           epoch_us(end_date) - epoch_us(date_trunc('week', end_date)) AS pos
    FROM task_instances WHERE end_date IS NOT NULL
),
s AS (
    SELECT duration,
           CASE WHEN pos < 4 * 86400000000 + 33300000000
                THEN monday - 7 * 86400000000 + 4 * 86400000000 + 76500000000
                ELSE monday + 4 * 86400000000 + 33300000000
                     + least(6, (pos - 4 * 86400000000 - 33300000000) // 7200000000) * 7200000000
           END AS k
    FROM t
)
SELECT to_timestamp((k) / 1000000) AS window_start,
       to_timestamp((CASE WHEN k - epoch_us(date_trunc('week', to_timestamp(k / 1000000))) = 4 * 86400000000 + 76500000000
                          THEN k + 7 * 86400000000 - 43200000000 ELSE k + 7200000000 END) / 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS attempts,
       sum(duration) AS total_duration
FROM s GROUP BY k
"""

_AS_OF = "(SELECT max(data_interval_end) FROM dag_runs)"

MISSING_INTERVALS_SQL = f"""
WITH fam AS (
    SELECT dag_id, min(execution_date) AS first_run,
           CASE WHEN starts_with(dag_id, 'schedule_') THEN 9000000000 ELSE 0 END AS off
    FROM dag_runs
    WHERE starts_with(dag_id, 'potential_market_') OR starts_with(dag_id, 'schedule_')
    GROUP BY dag_id
),
cal AS (
    SELECT dag_id, to_timestamp((t) / 1000000) AS interval_start, to_timestamp((t + {DAY_US}) / 1000000) AS interval_end
    FROM fam, LATERAL (
        SELECT unnest(generate_series(
            ((epoch_us(first_run) - off + {DAY_US} - 1) // {DAY_US}) * {DAY_US} + off,
            ((epoch_us({_AS_OF}) - off) // {DAY_US}) * {DAY_US} + off - {DAY_US},
            {DAY_US})) AS t
    )
)
SELECT dag_id, interval_start, interval_end FROM cal
WHERE NOT EXISTS (
    SELECT 1 FROM dag_runs r WHERE r.dag_id = cal.dag_id AND r.execution_date = cal.interval_start)
"""

LATEST_MISSING_INTERVAL_SQL = f"""
WITH fam AS (
    SELECT dag_id, min(execution_date) AS first_run,
           CASE WHEN starts_with(dag_id, 'market_monitor_') THEN {DAY_US} ELSE {MINUTE_US} END AS period
    FROM dag_runs
    WHERE starts_with(dag_id, 'sensor_sleep_') OR starts_with(dag_id, 'sensor_dag_')
       OR starts_with(dag_id, 'market_monitor_')
    GROUP BY dag_id
),
periodic AS (
    SELECT dag_id, first_run,
           (epoch_us({_AS_OF}) // period) * period - period AS s, period
    FROM fam
),
fri_dags AS (
    SELECT dag_id, min(execution_date) AS first_run FROM dag_runs
    WHERE starts_with(dag_id, 'exercise_') GROUP BY dag_id
),
fri_ticks AS (
    SELECT epoch_us(w) + 4 * 86400000000 + 33300000000 + h * 7200000000 AS t
    FROM (SELECT unnest(generate_series(
              date_trunc('week', (SELECT min(first_run) FROM fri_dags)) - INTERVAL 7 DAY,
              date_trunc('week', {_AS_OF}) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS w),
         (SELECT unnest(range(0, 7)) AS h)
),
fri_next AS (SELECT t, lead(t) OVER (ORDER BY t) AS nxt FROM fri_ticks),
fri AS (
    SELECT d.dag_id, max(n.t) AS s
    FROM fri_dags d JOIN fri_next n
      ON n.nxt <= epoch_us({_AS_OF}) AND n.t >= epoch_us(d.first_run)
    GROUP BY d.dag_id
),
latest AS (
    SELECT dag_id, to_timestamp((s) / 1000000) AS interval_start, to_timestamp((s + period) / 1000000) AS interval_end
    FROM periodic WHERE s >= epoch_us(first_run)
    UNION ALL
    SELECT f.dag_id, to_timestamp((f.s) / 1000000),
           to_timestamp(((SELECT min(nxt) FROM fri_next WHERE fri_next.t = f.s)) / 1000000)
    FROM fri f
)
SELECT dag_id, interval_start, interval_end FROM latest
WHERE NOT EXISTS (
    SELECT 1 FROM dag_runs r WHERE r.dag_id = latest.dag_id AND r.execution_date = latest.interval_start)
"""

BACKFILL_PARTITIONS_SQL = """
SELECT CAST(to_timestamp(((epoch_us(execution_date) // 86400000000) * 86400000000) / 1000000) AS DATE) AS interval_date,
       dag_id,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failed,
       sum(duration) AS total_duration
FROM task_instances
GROUP BY 1, 2
"""

STREAM_INTERVAL_TOTALS_SQL = f"""
SELECT * FROM ({INTERVAL_TOTALS_MINUTELY_SQL}) w
WHERE epoch_us(window_end) <= (SELECT epoch_us(max(end_date)) - 30000000 FROM task_instances)
"""

TASK_FAILURE_RATE_SQL = """
SELECT CAST(to_timestamp(((epoch_us(execution_date) // 86400000000) * 86400000000) / 1000000) AS DATE) AS interval_date,
       dag_id,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failed,
       count(*) FILTER (WHERE state = 'failed') / count(*) AS failure_rate
FROM task_instances
GROUP BY 1, 2
"""
