SELECT queue_id, interval_start::DATE AS day, count(*) AS slots FROM slot_history GROUP BY ALL
