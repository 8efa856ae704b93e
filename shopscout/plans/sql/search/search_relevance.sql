-- The ten best candidates of each request in default order.
-- uses: scored_candidates
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, shop_id)::INT AS pos,
       shop_id, name, category_name, seller_name, score, distance_m
FROM scored_candidates
WHERE orderby IS NULL
QUALIFY pos <= 10
