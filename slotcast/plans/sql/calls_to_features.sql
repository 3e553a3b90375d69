-- uses: build_interval_series AS series, build_feature_tables
SELECT * FROM build_feature_tables
