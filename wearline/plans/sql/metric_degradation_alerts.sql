-- Each run's test error against the median of the five before.
SELECT dataset, run_id, logged_at AS finished_at, entry_value AS test_mae,
       median(entry_value) OVER (PARTITION BY dataset ORDER BY logged_at,
       run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
           AS baseline_mae,
       (test_mae - 1.1 * baseline_mae > 1e-9) IS TRUE AS degraded
FROM (SELECT * FROM run_log
WHERE entry_name = 'test_mae' QUALIFY entry_id = max(entry_id) OVER (PARTITION BY dataset, run_id))
WHERE isfinite(entry_value)
