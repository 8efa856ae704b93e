-- The distinct lines of the rating export.
-- uses: valid_ratings
SELECT format('"{}","{}","{}"', user_id, shop_id, rating) AS line, count(*) AS copies FROM valid_ratings GROUP BY ALL
