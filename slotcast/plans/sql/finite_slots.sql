SELECT * REPLACE (if(isfinite(aht), aht, NULL) AS aht) FROM slot_history
