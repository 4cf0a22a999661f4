-- The answer to every order and stock call, from what had been written before it.
-- uses: create_work_orders
WITH calls AS (
    SELECT DISTINCT ON (call_id) * FROM tool_calls
    WHERE tool IN ('create_work_order', 'get_work_order', 'check_parts_inventory')
), levels AS (
    SELECT part_id, part_name, quantity, coalesce(min_stock, 10) AS min_stock, load_id, loaded_at
    FROM (FROM spare_stock UNION ALL BY NAME FROM spare_loads)
    WHERE part_name IS NOT NULL AND quantity IS NOT NULL
), answers AS (
    SELECT call_id, tool,
           (SELECT struct_pack(o.id, o.engine_id, o.priority, o.description, o.status, o.created_at, o.failure_mode_id)
            FROM create_work_orders o
            WHERE o.call_id = c.call_id
               OR (c.tool = 'get_work_order' AND o.id = c.work_order_id AND coalesce(o.call_id < c.call_id, true))
           ) AS work_order,
           (SELECT struct_pack(l.part_id, part_name, quantity, min_stock, load_id,
                               stock_status := if(quantity >= min_stock, 'ADEQUATE', 'LOW'))
            FROM levels l
            WHERE c.tool = 'check_parts_inventory' AND l.part_id = c.part_id AND coalesce(loaded_at <= called_at, true)
            ORDER BY load_id DESC NULLS LAST LIMIT 1
           ) AS spare
    FROM calls c
)
SELECT call_id, tool,
       CASE WHEN work_order IS NOT NULL OR spare IS NOT NULL THEN 'ok'
            WHEN tool = 'create_work_order' THEN 'rejected' ELSE 'not_found' END AS outcome,
       work_order, spare
FROM answers
