-- The proposals that become new open orders.
-- uses: proposed_work_orders
SELECT (SELECT coalesce(max(id), 0) FROM work_orders) + row_number() OVER (ORDER BY dataset, engine_id) AS id,
       dataset, engine_id, priority, description, failure_mode_id, 'OPEN' AS status, '2025-03-31T02:00:00' AS created_at
FROM proposed_work_orders ANTI JOIN work_orders USING (engine_id, description)
