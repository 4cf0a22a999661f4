-- Recent values against the earlier history, per engine and sensor.
-- uses: raw_sensors
WITH marked AS (
    SELECT *, least(20, greatest(5, n // 4)) AS m, place > n - m AS recent, place <= greatest(m, n - m) AS baseline
    FROM (SELECT *, row_number() OVER (series ORDER BY time_in_cycles) AS place, count(*) OVER series AS n
          FROM raw_sensors WHERE split = 'test' WINDOW series AS (PARTITION BY dataset, unit_nr, sensor_no))
), scored AS (
    SELECT dataset, unit_nr, sensor_no, count(*) FILTER (recent) AS recent_rows,
           count(*) FILTER (baseline) AS baseline_rows,
           if(stddev_pop(value) FILTER (baseline) < 1e-6, 1, stddev_pop(value) FILTER (baseline)) AS s,
           abs(avg(value) FILTER (recent) - avg(value) FILTER (baseline)) / s AS shift_score,
           abs(arg_max(value, place) - arg_min(value, place) FILTER (recent)) / s AS trend_score,
           shift_score + trend_score / 2 AS score
    FROM marked GROUP BY dataset, unit_nr, sensor_no
)
SELECT * EXCLUDE (s),
       row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY round(score, 6) DESC, sensor_no)::INTEGER
           AS sensor_rank
FROM scored
