-- The tag counts of every category after the change feed.
-- uses: shop_replica_stream as shops, changed_sellers as sellers, changed_categories as categories
-- uses: category_tag_counts
SELECT * FROM category_tag_counts
