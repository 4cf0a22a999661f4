-- Patches of 16 values, 8 apart, ending at the latest reading.
-- uses: latest_padded_windows
SELECT dataset, unit_nr, if(c <= 3, 'op_setting_' || c, 'sensor_' || (c - 3)) AS channel, patch_no, end_cycle,
       [line[c] FOR line IN span] AS patch
FROM (
    SELECT dataset, unit_nr, (skipped // 8)::INTEGER AS patch_no, cycles[skipped + 16] AS end_cycle,
           window_values[skipped + 1:skipped + 16] AS span, unnest(range(1, 25)) AS c
    FROM (SELECT *, unnest(range(len(cycles) - 16, -1, -8)) AS skipped FROM latest_padded_windows)
)
