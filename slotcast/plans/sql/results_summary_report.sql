-- uses: rounded_metrics
SELECT * REPLACE (upper(target) AS target) FROM rounded_metrics
