-- The answer to each call for recent cycles.
-- uses: clean_readings
WITH calls AS (
    SELECT DISTINCT call_id, upper(coalesce(dataset, 'FD001')) AS dataset, engine_id, coalesce(num_cycles, 36) AS wanted
    FROM tool_calls WHERE tool = 'get_latest_readings'
), answers AS (
    SELECT call_id, count(*)::INTEGER AS cycles_returned, max(time_in_cycles) AS latest_cycle,
           list({cycle: time_in_cycles, operating_settings: channels[1:3], sensors: channels[4:]} ORDER BY age DESC)
               AS readings
    FROM calls JOIN (
        SELECT dataset, unit_nr AS engine_id, time_in_cycles, channels,
               row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY time_in_cycles DESC) AS age
        FROM clean_readings WHERE split = 'test' AND regexp_full_match(dataset, 'FD00[1-4]')
    ) USING (dataset, engine_id)
    WHERE age <= wanted GROUP BY call_id
)
SELECT call_id, dataset, engine_id,
       CASE WHEN NOT regexp_full_match(dataset,
       'FD00[1-4]') THEN 'unsupported_dataset' WHEN wanted < 1 THEN 'bad_request'
            WHEN readings IS NULL THEN 'engine_not_found' ELSE 'ok' END AS status,
       cycles_returned, latest_cycle, readings
FROM calls LEFT JOIN answers USING (call_id)
