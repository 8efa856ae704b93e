-- Each request's hits in the order that it asks for.
-- uses: search_relevance, search_low_price
SELECT request_id, pos, shop_id, distance_m FROM search_relevance
UNION ALL
SELECT request_id, pos, shop_id, distance_m FROM search_low_price
