-- uses: featured_series
SELECT queue_id, period, count(*) AS rows_before,
    count(*) FILTER (fate = 'kept') AS rows_after,
    count(*) FILTER (fate = 'warm_up') AS warm_up_rows,
    count(*) FILTER (fate = 'no_aht') AS no_aht_rows,
    count(*) FILTER (fate = 'no_history') AS no_history_rows
FROM (
    SELECT *, CASE WHEN warm_up THEN 'warm_up' WHEN aht IS NULL THEN 'no_aht'
        WHEN NOT complete THEN 'no_history' ELSE 'kept' END AS fate
    FROM featured_series
)
GROUP BY ALL
