-- uses: history_series, split_features
SELECT *, fit_rows > 0 AND validation_rows > 0 AND test_rows > 0 AS ready
FROM (
    SELECT queue_id, period,
        count(*) FILTER (split = 'fit') AS fit_rows,
        count(*) FILTER (split = 'validation') AS validation_rows,
        count(*) FILTER (split IN ('fit', 'validation')) AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows,
        count(*) FILTER (split = 'unused') AS unused_rows
    FROM (SELECT DISTINCT queue_id, period FROM history_series)
    LEFT JOIN split_features USING (queue_id, period)
    GROUP BY ALL
)
