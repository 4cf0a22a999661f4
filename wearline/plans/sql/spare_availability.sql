-- The answer to each stock check.
SELECT call_id, part_id, quantity IS NOT NULL AS found, part_name, quantity, min_stock,
       quantity >= min_stock AS in_stock,
       CASE WHEN in_stock THEN 'ADEQUATE' WHEN found THEN 'LOW' END AS stock_status,
       if(found, NULL, 'Part not found in inventory') AS message
FROM (SELECT DISTINCT call_id, part_id FROM tool_calls WHERE tool = 'check_parts_inventory')
LEFT JOIN (SELECT * REPLACE (coalesce(min_stock, 10) AS min_stock) FROM spare_stock) USING (part_id)
