-- uses: feature_values
SELECT period, target, feature, count(*) AS train_rows,
    if(least(stddev_pop(value), stddev_pop(actual)) < 1e-6, NULL, corr(value, actual)) AS correlation
FROM (
    SELECT *, unnest(['volume', 'AHT']) AS target, unnest([volume, aht]) AS actual
    FROM feature_values
)
WHERE split IN ('fit', 'validation')
GROUP BY ALL
