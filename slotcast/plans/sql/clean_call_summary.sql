-- uses: clean_calls
SELECT if(grouping(queue_id) = 1, 'all', 'queue') AS scope, queue_id,
    count(*) AS calls, min(time_stamp) AS first_call, max(time_stamp) AS last_call,
    count(*) FILTER (answered = 'Y' AND talk_time > 0) AS handled_calls,
    round_even(avg(talk_time) FILTER (answered = 'Y' AND talk_time > 0), 2) AS aht
FROM clean_calls
GROUP BY ROLLUP (queue_id)
