-- uses: parsed_log
SELECT if(grouping(queue_id) = 1, 'all', 'queue') AS scope, queue_id,
    count(*) AS total_rows,
    count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (missing_duration) AS missing_durations,
    count(*) FILTER (negative_duration) AS negative_durations,
    count(*) FILTER (bad_flag) AS bad_flags,
    count(*) FILTER (is_valid) AS kept_rows,
    count(*) FILTER (NOT is_valid) AS removed_rows
FROM parsed_log
GROUP BY ROLLUP (queue_id)
