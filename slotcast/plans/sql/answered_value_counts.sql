SELECT answered, count(*) AS calls,
    row_number() OVER (ORDER BY count(*) DESC, answered NULLS FIRST)::INT AS position
FROM call_log
GROUP BY answered
