-- uses: build_feature_tables
SELECT *, CASE WHEN interval_start < '2023-07-03' THEN 'fit'
    WHEN interval_start < '2023-07-17' THEN 'validation'
    WHEN interval_start < '2023-07-24' THEN 'test' ELSE 'unused' END AS split
FROM build_feature_tables
