-- The relevance search over the catalogue after the change feed.
-- uses: shop_replica_stream as shops, changed_sellers as sellers, changed_categories as categories
-- uses: search_relevance
SELECT request_id, pos, shop_id, name, score, distance_m FROM search_relevance
