SELECT * FROM (VALUES ('15m', 32), ('1h', 8), ('4h', 2), ('8h', 1)) AS lags(period, day_rows)
