-- Each count of finished attempts once.
SELECT DISTINCT *, time_bucket(INTERVAL 300 SECOND, ts) AS bucket_start
FROM monitor_points
WHERE resource_type = 'run_job' AND metric_type = 'completed_task_attempt_count' AND point_value IS NOT NULL
