SELECT run_id, period, target, queue_id, gbt_mae,
    lag(run_id) OVER w AS previous_run_id,
    lag(gbt_mae) OVER w AS previous_mae,
    gbt_mae - lag(gbt_mae) OVER w AS mae_change,
    min(gbt_mae) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_mae
FROM (
    SELECT * FROM run_metrics
    QUALIFY line_id = min(line_id) OVER (PARTITION BY run_id, period, target)
)
JOIN backtest_runs USING (run_id)
WHERE isfinite(gbt_mae)
WINDOW w AS (PARTITION BY queue_id, period, target ORDER BY started_at, run_id)
