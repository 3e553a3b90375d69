-- uses: parsed_log
SELECT row_index, queue_id, time_stamp, talk_time, answered, received_at,
    concat_ws(',',
        if(bad_time, 'bad_time', NULL),
        if(missing_duration, 'missing_duration', NULL),
        if(negative_duration, 'negative_duration', NULL),
        if(bad_flag, 'bad_flag', NULL)
    ) AS reasons
FROM parsed_log
WHERE NOT is_valid
