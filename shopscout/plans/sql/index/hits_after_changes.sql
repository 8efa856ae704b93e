-- Every request's hits, in the order that it asks for, over the catalogue after the change feed.
-- uses: shop_replica_stream as shops, changed_sellers as sellers, changed_categories as categories
-- uses: ranked_hits
SELECT * FROM ranked_hits
