-- uses: clean_calls, build_interval_series, calls_to_features
SELECT stage, period, count(*) AS "rows", min(moment) AS first_time, max(moment) AS last_time
FROM (
    SELECT 'calls' AS stage, NULL AS period, time_stamp AS moment FROM clean_calls
    UNION ALL
    SELECT 'series', period, interval_start FROM build_interval_series
    UNION ALL
    SELECT 'features', period, interval_start FROM calls_to_features
)
GROUP BY ALL
