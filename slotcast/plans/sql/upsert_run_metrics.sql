SELECT r.queue_id, m.* REPLACE (
    if(isnan(naive_mae), NULL, naive_mae) AS naive_mae,
    if(isnan(seasonal_mae), NULL, seasonal_mae) AS seasonal_mae,
    if(isnan(gbt_mae), NULL, gbt_mae) AS gbt_mae
)
FROM run_metrics m
JOIN backtest_runs r USING (run_id)
WHERE NOT EXISTS (
    SELECT 1 FROM backtest_runs later
    WHERE later.queue_id = r.queue_id
        AND (later.started_at, later.run_id) > (r.started_at, r.run_id)
        AND later.run_id IN (SELECT run_id FROM run_metrics)
        AND (coalesce(len(later.period_args), 0) = 0 OR list_contains(later.period_args, m.period))
)
