-- The features and label of every usable line of raw click features.
-- uses: raw_feature_showings as impressions, click_features_encode
SELECT impression_id AS line_id, features, label FROM click_features_encode
