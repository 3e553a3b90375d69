-- uses: rounded_metrics
SELECT line_id, run_id, period, if(m.target = 'AHT', 'AHT', 'Volume') AS target,
    unnest(['Naive (lag1)', 'Seasonal (lag week)', 'Boosted trees']) AS model,
    unnest([naive_mae, seasonal_mae, gbt_mae]) AS mae,
    if(m.target = 'volume', 'calls', 'seconds') AS unit
FROM rounded_metrics m
