-- The reported trigger times of the schedules.
SELECT * FROM monitor_points
WHERE resource_type = 'cloud_scheduler_job' AND metric_type = 'last_job_run_time' AND point_value IS NOT NULL
