SELECT queue_id, count(*) OVER contest AS lines_compared, p.*
FROM run_params p
JOIN backtest_runs USING (run_id)
WHERE isfinite(val_mae)
WINDOW contest AS (PARTITION BY queue_id, period, target)
QUALIFY row_number() OVER (contest ORDER BY val_mae, line_id) = 1
