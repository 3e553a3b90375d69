-- uses: history_series AS series, standard_lags AS lags
SELECT *, list_count([
        volume_lag1, volume_lag2, aht_lag1, aht_lag2, volume_lag_day, aht_lag_day, volume_lag_week,
        aht_lag_week, volume_roll_mean_4, aht_roll_mean_4, aht_roll_mean_8, aht_roll_std_4,
        volume_roll_std_4, aht_roll_median_2, aht_roll_median_4, aht_roll_median_8,
        aht_roll_median_16, aht_roll_median_32
    ]) = if(period = '15m', 16, 15) AS complete
FROM (
    SELECT *,
        year(interval_start)::INT AS year,
        month(interval_start)::INT AS month,
        hour(interval_start)::INT AS hour,
        (isodow(interval_start) - 1)::INT AS day_of_week,
        (day_of_week >= 5)::INT AS is_weekend,
        sin(2 * pi() * hour / 24) AS hour_sin,
        cos(2 * pi() * hour / 24) AS hour_cos,
        sin(2 * pi() * day_of_week / 7) AS dow_sin,
        cos(2 * pi() * day_of_week / 7) AS dow_cos,
        sin(2 * pi() * (month - 1) / 12) AS month_sin,
        cos(2 * pi() * (month - 1) / 12) AS month_cos,
        lag(volume::DOUBLE, 1) OVER w AS volume_lag1,
        lag(volume::DOUBLE, 2) OVER w AS volume_lag2,
        lag(aht, 1) OVER w AS aht_lag1,
        lag(aht, 2) OVER w AS aht_lag2,
        lag(volume::DOUBLE, day_rows) OVER w AS volume_lag_day,
        lag(aht, day_rows) OVER w AS aht_lag_day,
        lag(volume::DOUBLE, 7 * day_rows) OVER w AS volume_lag_week,
        lag(aht, 7 * day_rows) OVER w AS aht_lag_week,
        if(count(volume) OVER w4 = 4, avg(volume) OVER w4, NULL) AS volume_roll_mean_4,
        if(count(aht) OVER w4 = 4, avg(aht) OVER w4, NULL) AS aht_roll_mean_4,
        if(count(aht) OVER w8 = 8, avg(aht) OVER w8, NULL) AS aht_roll_mean_8,
        if(count(aht) OVER w4 = 4, stddev_samp(aht) OVER w4, NULL) AS aht_roll_std_4,
        if(count(volume) OVER w4 = 4, stddev_samp(volume) OVER w4, NULL) AS volume_roll_std_4,
        if(period IN ('4h', '8h') AND count(aht) OVER w2 = 2, median(aht) OVER w2, NULL)
            AS aht_roll_median_2,
        if(period <> '15m' AND count(aht) OVER w4 = 4, median(aht) OVER w4, NULL)
            AS aht_roll_median_4,
        if(period IN ('15m', '1h') AND count(aht) OVER w8 = 8, median(aht) OVER w8, NULL)
            AS aht_roll_median_8,
        if(period = '15m' AND count(aht) OVER w16 = 16, median(aht) OVER w16, NULL)
            AS aht_roll_median_16,
        if(period = '15m' AND count(aht) OVER w32 = 32, median(aht) OVER w32, NULL)
            AS aht_roll_median_32,
        lag(interval_start, 7 * day_rows) OVER w AS row_lag_start,
        row_number() OVER w <= greatest(7 * day_rows, 8) AS warm_up
    FROM series
    JOIN lags USING (period)
    WINDOW w AS (PARTITION BY queue_id, period ORDER BY interval_start),
        w2 AS (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING),
        w4 AS (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        w8 AS (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
        w16 AS (w ROWS BETWEEN 16 PRECEDING AND 1 PRECEDING),
        w32 AS (w ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING)
)
