-- uses: history_series
SELECT * FROM history_series
