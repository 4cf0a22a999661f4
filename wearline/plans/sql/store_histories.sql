-- The labelled readings, which storing them in sorted buckets must not change.
-- uses: processed_csv_reload
SELECT * FROM processed_csv_reload
