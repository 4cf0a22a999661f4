-- The share of succeeded attempts per five minutes.
-- uses: finished_attempts
SELECT bucket_start, sum(point_value)::BIGINT AS attempts,
       coalesce(sum(point_value) FILTER (status = 'succeeded'), 0)::BIGINT AS succeeded,
       100 * succeeded / nullif(attempts, 0) AS success_percent
FROM finished_attempts GROUP BY bucket_start
