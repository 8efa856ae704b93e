-- The valid lines of raw click features, in the shape of impressions.
-- uses: raw_features_file_load
SELECT line_id AS impression_id, * EXCLUDE (line_id, status) FROM raw_features_file_load WHERE status = 'ok'
