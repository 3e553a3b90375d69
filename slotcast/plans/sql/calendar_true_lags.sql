-- uses: history_series, featured_series
SELECT s.queue_id, s.period, s.interval_start,
    d.volume AS volume_prev_day, d.aht AS aht_prev_day,
    w.volume AS volume_prev_week, w.aht AS aht_prev_week,
    row_lag_start, coalesce(row_lag_start = s.interval_start - INTERVAL 7 DAY, false) AS aligned
FROM featured_series s
LEFT JOIN history_series d ON d.queue_id = s.queue_id AND d.period = s.period
    AND d.interval_start = s.interval_start - INTERVAL 1 DAY
LEFT JOIN history_series w ON w.queue_id = s.queue_id AND w.period = s.period
    AND w.interval_start = s.interval_start - INTERVAL 7 DAY
