SELECT run_id, key, date_trunc('hour', logged_at) AS window_start, count(*) AS rows,
       avg(CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END) AS avg_value, max(step) AS max_step
FROM (SELECT DISTINCT run_id, key, step, value, logged_at FROM metric_log) t
GROUP BY run_id, key, date_trunc('hour', logged_at)
