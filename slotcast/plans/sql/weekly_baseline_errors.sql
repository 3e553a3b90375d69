-- uses: baseline_rows
SELECT queue_id, period, target, week_start, count(*) AS scored_rows,
    avg(abs(actual - naive)) AS naive_mae, avg(abs(actual - seasonal)) AS seasonal_mae,
    max(running_naive) AS running_naive_mae, max(running_seasonal) AS running_seasonal_mae
FROM (
    SELECT *, avg(abs(actual - naive)) OVER so_far AS running_naive,
        avg(abs(actual - seasonal)) OVER so_far AS running_seasonal
    FROM (SELECT *, date_trunc('week', interval_start)::DATE AS week_start FROM baseline_rows)
    WINDOW so_far AS (PARTITION BY queue_id, period, target ORDER BY week_start)
)
GROUP BY ALL
