-- The inverted index of names after the change feed.
-- uses: shop_replica_stream as shops, changed_sellers as sellers, changed_categories as categories
-- uses: name_postings
SELECT * FROM name_postings
