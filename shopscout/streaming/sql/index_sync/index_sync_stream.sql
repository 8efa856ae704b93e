-- The search documents after the change feed.
-- uses: shop_replica_stream as shops, changed_sellers as sellers, changed_categories as categories
-- uses: index_documents_build
SELECT * FROM index_documents_build
