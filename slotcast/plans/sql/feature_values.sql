-- uses: split_features
UNPIVOT split_features
ON COLUMNS(* EXCLUDE (queue_id, period, interval_start, split, volume, aht))::DOUBLE
INTO NAME feature VALUE value
