-- The ten cheapest candidates of each request that chooses an order.
-- uses: scored_candidates
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY price_per_man, shop_id)::INT AS pos,
       shop_id, name, category_name, seller_name, price_per_man, distance_m
FROM scored_candidates
WHERE orderby IS NOT NULL
QUALIFY pos <= 10
