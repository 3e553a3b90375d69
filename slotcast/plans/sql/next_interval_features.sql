-- uses: series_with_next_bucket AS series, featured_series
SELECT * EXCLUDE (volume, aht, day_rows, row_lag_start, warm_up)
FROM featured_series
WHERE volume IS NULL
