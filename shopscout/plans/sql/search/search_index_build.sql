-- The documents of the search index.
-- uses: indexed_shops, name_postings
SELECT id AS shop_id, category_id, doc_len,
       0.2 * remark_score::DOUBLE + 0.1 * seller_remark_score::DOUBLE AS reviews,
       seller_disabled_flag = 0 AS searchable
FROM indexed_shops
LEFT JOIN (SELECT DISTINCT shop_id, doc_len FROM name_postings) ON shop_id = id
