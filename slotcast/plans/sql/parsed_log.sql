SELECT *,
    called_at IS NULL AS bad_time,
    seconds IS NULL AS missing_duration,
    coalesce(seconds < 0, false) AS negative_duration,
    coalesce(answered NOT IN ('Y', 'N'), true) AS bad_flag,
    NOT (bad_time OR missing_duration OR negative_duration OR bad_flag) AS is_valid,
    hour(called_at) BETWEEN 9 AND 16 AS in_hours
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(time_stamp, '\d\d?/\d\d?/\d\d\s+(0?[1-9]|1[0-2]):\d\d?\s+[AaPp][Mm]')
            THEN try_strptime(upper(regexp_replace(time_stamp, '\s+', ' ', 'g')), '%m/%d/%y %I:%M %p')
        END AS called_at,
        CASE WHEN regexp_full_match(talk_time, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(talk_time AS DOUBLE)) THEN try_cast(talk_time AS DOUBLE) * 60
        END AS seconds
    FROM call_log
)
