-- Blade stock for the orders on the high pressure compressor.
SELECT id, engine_id, failure_mode_id, part_id, quantity,
       CASE WHEN quantity IS NULL THEN 'NOT_FOUND'
           WHEN quantity >= coalesce(min_stock, 10) THEN 'ADEQUATE' ELSE 'LOW' END
           AS stock_status
FROM (SELECT *, 'HPC-BLADE-001' AS part_id FROM work_orders WHERE failure_mode_id ILIKE '%hpc%')
LEFT JOIN spare_stock USING (part_id)
