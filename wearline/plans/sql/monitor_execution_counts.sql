-- Attempts per five minutes and status.
-- uses: finished_attempts
SELECT bucket_start, coalesce(status, 'unknown') AS status, sum(point_value)::BIGINT AS executions
FROM finished_attempts GROUP BY ALL
