-- uses: best_model_report
SELECT site, period, target, count(*) AS contests,
    count(*) FILTER (best_model = 'Naive (lag1)') AS naive_wins,
    count(*) FILTER (best_model = 'Seasonal (lag week)') AS seasonal_wins,
    count(*) FILTER (best_model = 'Boosted trees') AS gbt_wins,
    avg((best_model = 'Boosted trees')::INT) AS gbt_share
FROM best_model_report
LEFT JOIN backtest_runs USING (run_id)
LEFT JOIN call_queues USING (queue_id)
WHERE best_model IS NOT NULL
GROUP BY ALL
