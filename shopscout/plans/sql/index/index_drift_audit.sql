-- The documents that differ before and after the change feed.
-- uses: indexed_shops, shop_replica_stream, changed_sellers, changed_categories
WITH changed AS (
    SELECT s.*, c.name AS category_name, e.remark_score AS seller_remark_score, e.disabled_flag AS seller_disabled_flag
    FROM shop_replica_stream s
    JOIN changed_categories c ON c.id = s.category_id
    JOIN changed_sellers e ON e.id = s.seller_id
), compared AS (
    SELECT id,
           CASE WHEN o.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'obsolete' ELSE 'stale' END AS drift,
           nullif(concat_ws(',',
               CASE WHEN o.category_id <> n.category_id THEN 'category_id' END,
               CASE WHEN o.category_name <> n.category_name THEN 'category_name' END,
               CASE WHEN o.latitude <> n.latitude OR o.longitude <> n.longitude THEN 'location' END,
               CASE WHEN o.name <> n.name THEN 'name' END,
               CASE WHEN o.price_per_man <> n.price_per_man THEN 'price_per_man' END,
               CASE WHEN o.remark_score <> n.remark_score THEN 'remark_score' END,
               CASE WHEN o.seller_disabled_flag <> n.seller_disabled_flag THEN 'seller_disabled_flag' END,
               CASE WHEN o.seller_id <> n.seller_id THEN 'seller_id' END,
               CASE WHEN o.seller_remark_score <> n.seller_remark_score THEN 'seller_remark_score' END,
               CASE WHEN o.tags <> n.tags THEN 'tags' END), '') AS fields
    FROM indexed_shops o
    FULL JOIN changed n USING (id)
)
SELECT * FROM compared WHERE drift <> 'stale' OR fields IS NOT NULL
