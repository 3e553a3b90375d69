SELECT run_id, period, queue_id,
    row_number() OVER (PARTITION BY run_id ORDER BY known)::INT AS position
FROM (
    SELECT *, unnest(['15m', '1h', '4h', '8h']) AS period, unnest([1, 2, 3, 4]) AS known
    FROM backtest_runs
)
WHERE coalesce(len(period_args), 0) = 0 OR list_contains(period_args, period)
