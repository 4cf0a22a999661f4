-- The greatest trigger time per schedule and minute.
-- uses: schedule_triggers
SELECT job_name, date_trunc('minute', ts) AS bucket_start, max(point_value) AS last_run_ms
FROM schedule_triggers GROUP BY ALL
