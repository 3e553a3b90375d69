-- uses: baseline_rows, calendar_true_lags
SELECT period, target, count(*) AS test_rows, count(*) FILTER (NOT aligned) AS misaligned_rows,
    avg(abs(actual - seasonal)) AS row_lag_mae,
    avg(abs(actual - if(target = 'volume', volume_prev_week, aht_prev_week))) AS calendar_lag_mae
FROM baseline_rows
JOIN calendar_true_lags USING (queue_id, period, interval_start)
WHERE split = 'test' AND aht_prev_week IS NOT NULL
GROUP BY ALL
