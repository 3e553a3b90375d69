SELECT * FROM (VALUES ('15m', 32), ('1h', 8), ('4h', 3), ('8h', 2)) AS lags(period, day_rows)
