-- uses: parsed_log
SELECT queue_id, called_at AS time_stamp, seconds AS talk_time, answered, received_at
FROM parsed_log
WHERE is_valid
