-- uses: featured_series
SELECT * EXCLUDE (day_rows, row_lag_start, warm_up, complete)
FROM featured_series
WHERE complete AND aht IS NOT NULL
