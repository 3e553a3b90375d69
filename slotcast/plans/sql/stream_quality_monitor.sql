-- uses: parsed_log
SELECT date_trunc('hour', received_at) AS received_hour,
    count(*) AS total_rows,
    count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (missing_duration) AS missing_durations,
    count(*) FILTER (negative_duration) AS negative_durations,
    count(*) FILTER (bad_flag) AS bad_flags,
    count(*) FILTER (is_valid) AS kept_rows,
    count(*) FILTER (is_valid AND received_at > called_at + INTERVAL 60 MINUTE) AS late_rows
FROM parsed_log
GROUP BY ALL
