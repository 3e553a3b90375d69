-- uses: calibration_pairs
SELECT queue_id, period, interval_start::DATE AS forecast_day, target, model, count(*) AS pairs,
    avg(abs(predicted - actual)) AS mae
FROM calibration_pairs
JOIN backtest_runs USING (run_id)
GROUP BY ALL
