-- uses: resolve_run_periods, expand_search_spaces
SELECT run_id, period, target, if(reused_line_id IS NULL, 'search', 'reuse') AS action,
    reused_line_id, if(reused_line_id IS NULL, candidates + 1, 2) AS fits
FROM (
    SELECT r.run_id, n.period, s.target, s.candidates, (
        SELECT arg_max(p.line_id, (e.started_at, e.run_id, p.line_id))
        FROM run_params p
        JOIN backtest_runs e USING (run_id)
        WHERE e.queue_id = r.queue_id AND (e.started_at, e.run_id) < (r.started_at, r.run_id)
            AND p.period = n.period AND p.target = 'volume' AND s.target = 'volume'
            AND p.period NOT IN (
                SELECT period FROM search_spaces WHERE target = 'volume' AND period IS NOT NULL
            )
    ) AS reused_line_id
    FROM resolve_run_periods n
    JOIN backtest_runs r USING (run_id)
    JOIN (
        SELECT period, target, count(*) AS candidates FROM expand_search_spaces GROUP BY ALL
    ) s USING (period)
)
