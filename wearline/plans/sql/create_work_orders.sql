-- The order table after all valid create calls.
SELECT *, NULL::BIGINT AS call_id FROM work_orders
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM work_orders) + row_number() OVER (ORDER BY call_id), engine_id, priority,
       description,
       'OPEN', replace(strftime(called_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), failure_mode_id, call_id
FROM (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE tool = 'create_work_order')
WHERE engine_id IS NOT NULL AND priority IS NOT NULL AND description IS NOT NULL
