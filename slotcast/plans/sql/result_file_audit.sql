-- uses: resolve_run_periods
WITH metrics AS (
    SELECT run_id, period, list(target ORDER BY target) AS targets, list(test_rows) AS sizes
    FROM run_metrics
    GROUP BY ALL
), params AS (
    SELECT run_id, period, list(target ORDER BY target) AS targets FROM run_params GROUP BY ALL
), predicted AS (
    SELECT run_id, period, count(DISTINCT interval_start) AS buckets FROM run_predictions GROUP BY ALL
)
SELECT run_id, period,
    coalesce(len(metrics.targets), 0) AS metric_rows,
    coalesce(len(params.targets), 0) AS param_rows,
    coalesce(buckets, 0) AS prediction_rows,
    CASE WHEN run_id NOT IN (SELECT run_id FROM backtest_runs) THEN 'unknown_run'
        WHEN position IS NULL THEN 'not_requested'
        WHEN 0 IN (metric_rows, param_rows, prediction_rows) THEN 'missing'
        WHEN metrics.targets <> ['AHT', 'volume'] OR params.targets <> ['AHT', 'volume']
            THEN 'bad_lines'
        WHEN sizes <> [buckets, buckets] THEN 'count_mismatch'
        ELSE 'ok' END AS status
FROM resolve_run_periods
FULL JOIN metrics USING (run_id, period)
FULL JOIN params USING (run_id, period)
FULL JOIN predicted USING (run_id, period)
