-- uses: parsed_log
SELECT queue_id, step_no, step,
    count(*) FILTER (lost_at >= step_no) AS rows_in,
    count(*) FILTER (lost_at > step_no) AS rows_out,
    count(*) FILTER (lost_at = step_no) AS rows_removed
FROM (
    SELECT queue_id,
        CASE WHEN bad_time THEN 1 WHEN missing_duration THEN 2 WHEN negative_duration THEN 3
            WHEN bad_flag THEN 4 WHEN NOT in_hours THEN 5
            WHEN answered <> 'Y' OR seconds = 0 THEN 6 ELSE 7 END AS lost_at,
        unnest([1, 2, 3, 4, 5, 6]) AS step_no,
        unnest(['time_parsed', 'duration_parsed', 'not_negative', 'flag_valid', 'in_hours',
            'handled']) AS step
    FROM parsed_log
)
GROUP BY ALL
