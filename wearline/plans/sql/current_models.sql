-- The model that serves each dataset.
-- uses: valid_models
SELECT * FROM valid_models WHERE is_current
