-- uses: build_feature_tables
SELECT * FROM build_feature_tables
