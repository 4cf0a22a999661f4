-- The inventory after all valid loads.
SELECT * FROM (
    SELECT part_id, part_name, quantity, coalesce(min_stock, 10) AS min_stock, load_id
    FROM spare_loads WHERE part_id IS NOT NULL AND part_name IS NOT NULL AND quantity IS NOT NULL
    UNION ALL SELECT part_id, part_name, quantity, min_stock, NULL FROM spare_stock
)
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY load_id DESC NULLS LAST) = 1
