-- uses: clean_calls
SELECT *,
    time_bucket(INTERVAL 15 MINUTE, time_stamp) AS interval_start,
    CASE WHEN answered = 'Y' AND talk_time > 0 THEN talk_time END AS handle_time
FROM clean_calls
WHERE hour(time_stamp) BETWEEN 9 AND 16
