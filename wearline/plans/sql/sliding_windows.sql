-- Raw windows of 56 readings, 8 apart.
-- uses: processed_csv_reload
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, split, unit_nr ORDER BY time_in_cycles) AS place
    FROM processed_csv_reload
)
SELECT dataset, split, unit_nr, end_cycle, min(time_in_cycles) AS start_cycle, target,
       list(channels ORDER BY place) AS window_values
FROM (SELECT dataset, split, unit_nr, time_in_cycles AS end_cycle, rul_capped AS target,
             unnest(range(place - 55, place + 1)) AS place
      FROM numbered WHERE numbered.place >= 56 AND numbered.place % 8 = 0)
JOIN numbered USING (dataset, split, unit_nr, place)
GROUP BY dataset, split, unit_nr, end_cycle, target
