-- Rating totals per shop.
-- uses: valid_ratings
SELECT shop_id, count(*) AS ratings, count(*) FILTER (WHERE rating = 0) AS zero_ratings,
       avg(rating) AS mean_rating, max(line_id) AS last_line_id
FROM valid_ratings
GROUP BY shop_id
