-- uses: in_hours_calls
SELECT queue_id, interval_start,
    count(*) FILTER (NOT late) AS first_volume, avg(handle_time) FILTER (NOT late) AS first_aht,
    count(*) AS final_volume, avg(handle_time) AS final_aht, max(received_at) AS settled_at
FROM (SELECT *, received_at::DATE > time_stamp::DATE AS late FROM in_hours_calls)
GROUP BY queue_id, interval_start
HAVING bool_or(late)
