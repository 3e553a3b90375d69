-- uses: feature_values
SELECT period, scaler, feature, count(*) AS fitted_rows, avg(value) AS mean,
    if(stddev_pop(value) < 1e-6, 1, stddev_pop(value)) AS scale
FROM (SELECT *, unnest(['tune', 'final']) AS scaler FROM feature_values)
WHERE split = 'fit' OR (split = 'validation' AND scaler = 'final')
GROUP BY ALL
