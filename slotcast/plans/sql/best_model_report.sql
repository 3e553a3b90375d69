-- uses: rounded_metrics
SELECT run_id, period, target, least(naive_mae, seasonal_mae, gbt_mae) AS mae,
    CASE WHEN naive_mae = mae THEN 'Naive (lag1)'
        WHEN seasonal_mae = mae THEN 'Seasonal (lag week)'
        WHEN gbt_mae = mae THEN 'Boosted trees' END AS best_model
FROM rounded_metrics
QUALIFY line_id = min(line_id) OVER (PARTITION BY run_id, period, target)
