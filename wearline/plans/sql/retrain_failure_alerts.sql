-- Days with failures, and the length of each outage so far.
-- uses: finished_attempts
WITH days AS (
    SELECT job_name, ts::DATE AS run_day, sum(point_value) FILTER (status = 'failed')::BIGINT AS failed,
           coalesce(sum(point_value) FILTER (status = 'succeeded'), 0)::BIGINT AS succeeded, succeeded > 0 AS recovered
    FROM finished_attempts GROUP BY job_name, run_day HAVING failed > 0
)
SELECT * EXCLUDE (island),
       if(recovered, 0, row_number() OVER (PARTITION BY job_name, recovered, island ORDER BY run_day))::INTEGER
           AS days_down
FROM (SELECT *, run_day - row_number() OVER (PARTITION BY job_name, recovered ORDER BY run_day)::INTEGER AS island
    FROM days)
