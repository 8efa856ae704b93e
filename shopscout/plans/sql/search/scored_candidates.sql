-- Every candidate of every search request, with its relevance score and distance.
-- uses: answerable_searches, request_angles, indexed_shops, text_scores, keyword_categories
SELECT r.request_id, r.orderby, s.id AS shop_id, s.name, s.category_name, s.seller_name, s.price_per_man, s.tag_list,
       t.text_score IS NOT NULL AS by_name,
       coalesce(k.mentions, 0) AS mentions,
       coalesce(t.text_score, 0) + 9 * pow(0.5, pow(angle * 6371.0087714 / 100, 2))
           + 0.2 * s.remark_score::DOUBLE + 0.1 * s.seller_remark_score::DOUBLE AS score,
       floor(angle * 6371008.7714)::INT AS distance_m
FROM answerable_searches r
JOIN request_angles a ON a.request_id = r.request_id
JOIN indexed_shops s ON s.id = a.shop_id
LEFT JOIN text_scores t ON t.keyword = r.keyword AND t.shop_id = s.id
LEFT JOIN (SELECT keyword, category_id, count(*) AS mentions FROM keyword_categories GROUP BY ALL) k
       ON k.keyword = r.keyword AND k.category_id = s.category_id
WHERE s.seller_disabled_flag = 0
  AND (r.category_id IS NULL OR r.category_id = s.category_id)
  AND (r.tags IS NULL OR list_contains(s.tag_list, r.tags))
  AND (t.text_score IS NOT NULL OR k.mentions IS NOT NULL)
