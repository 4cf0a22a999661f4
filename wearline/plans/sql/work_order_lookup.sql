-- The answer to each order lookup.
SELECT call_id, work_order_id, engine_id, priority, description, status, created_at, failure_mode_id,
       if(id IS NULL, 'Work order not found', NULL) AS error
FROM (SELECT DISTINCT call_id, work_order_id FROM tool_calls WHERE tool = 'get_work_order')
LEFT JOIN work_orders ON id = work_order_id
