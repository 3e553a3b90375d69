SELECT run_id, target,
    (row_number() OVER (PARTITION BY run_id, target ORDER BY line_id) - 1)::INT AS position, period,
    if(isnan(naive_mae), NULL, naive_mae) AS naive_mae,
    if(isnan(seasonal_mae), NULL, seasonal_mae) AS seasonal_mae,
    if(isnan(gbt_mae), NULL, gbt_mae) AS gbt_mae,
    if(target = 'volume', 'calls', 'seconds') AS unit
FROM run_metrics
WHERE target IN ('volume', 'AHT')
