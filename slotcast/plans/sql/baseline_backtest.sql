-- uses: baseline_rows
SELECT queue_id, period, target,
    avg(abs(actual - naive)) FILTER (split = 'test') AS naive_mae,
    avg(abs(actual - seasonal)) FILTER (split = 'test') AS seasonal_mae,
    count(*) FILTER (split IN ('fit', 'validation')) AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows
FROM baseline_rows
GROUP BY ALL
HAVING test_rows > 0
