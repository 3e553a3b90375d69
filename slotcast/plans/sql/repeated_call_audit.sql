-- uses: parsed_log
SELECT queue_id, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_calls,
    count(*) FILTER (copies > 1) AS repeated_calls,
    count(*) FILTER (arrivals > 1) AS resent_later,
    sum(if(is_valid AND in_hours, copies - 1, 0))::BIGINT AS surplus_volume
FROM (
    SELECT * EXCLUDE (received_at), count(*) AS copies, count(DISTINCT received_at) AS arrivals
    FROM parsed_log
    GROUP BY ALL
)
GROUP BY queue_id
