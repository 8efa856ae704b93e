-- The first twenty substring matches of each request.
-- uses: substring_matches, blend_scores, shops_with_parents
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE WHEN orderby IS NULL THEN round(score, 9) END DESC NULLS LAST,
                    CASE WHEN orderby = 1 THEN m.price_per_man END,
                    shop_id)::INT AS pos,
       shop_id, name, category_name, seller_name, m.price_per_man, distance_m, score,
       count(*) OVER (PARTITION BY request_id) AS total
FROM substring_matches m
JOIN blend_scores USING (request_id, shop_id)
JOIN shops_with_parents ON id = shop_id
QUALIFY pos <= 20
