-- Stretches of days without a trigger.
-- uses: schedule_triggers
WITH run_days AS (
    SELECT DISTINCT job_name, point_value // 86400000 AS day,
           (SELECT max(ts)::DATE - DATE '1970-01-01' FROM schedule_triggers) AS horizon
    FROM schedule_triggers WHERE point_value >= 0
), missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY job_name ORDER BY day) AS island
    FROM (SELECT job_name, horizon, unnest(range(min(day), horizon + 1)) AS day FROM run_days
        GROUP BY job_name, horizon)
    ANTI JOIN run_days USING (job_name, day)
)
SELECT job_name, DATE '1970-01-01' + min(day)::INTEGER AS first_missed,
       DATE '1970-01-01' + max(day)::INTEGER AS last_missed,
       count(*)::INTEGER AS missed_days, max(day) = horizon AS ongoing
FROM missed GROUP BY job_name, horizon, island
