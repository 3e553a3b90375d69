-- uses: calibration_pairs
SELECT queue_id, period, target,
    row_number() OVER (
        PARTITION BY queue_id, period, target
        ORDER BY abs(actual - predicted) DESC, run_id, interval_start
    )::INT AS position,
    run_id, interval_start, actual, predicted, abs(actual - predicted) AS abs_error
FROM calibration_pairs
JOIN backtest_runs USING (run_id)
WHERE model = 'gbt'
QUALIFY position <= 10
