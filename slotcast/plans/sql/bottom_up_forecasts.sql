-- uses: finite_predictions
SELECT rolled.*, direct.volume_pred_gbt AS volume_direct, direct.aht_pred_gbt AS aht_direct
FROM (
    SELECT run_id, hours || 'h' AS period,
        time_bucket(to_hours(hours), interval_start) AS interval_start,
        count(*) AS slots, sum(volume_pred_gbt) AS volume_bottom_up,
        sum(aht_pred_gbt * volume_pred_gbt) FILTER (volume_pred_gbt > 0)
            / sum(volume_pred_gbt) FILTER (volume_pred_gbt > 0 AND aht_pred_gbt IS NOT NULL)
            AS aht_bottom_up
    FROM (SELECT *, unnest([1, 4, 8]) AS hours FROM finite_predictions WHERE period = '15m')
    WHERE volume_pred_gbt IS NOT NULL
    GROUP BY 1, 2, 3
) rolled
LEFT JOIN finite_predictions direct USING (run_id, period, interval_start)
