-- Every entry of every stored list, with its shop.
-- uses: recall_lists_compact, shops_with_parents
SELECT user_id, pos, shop_id, id IS NOT NULL AS found, name, remark_score, price_per_man, seller_name, category_name
FROM (SELECT user_id, generate_subscripts(ids, 1)::INT AS pos, unnest(ids) AS shop_id FROM recall_lists_compact)
LEFT JOIN shops_with_parents ON id = shop_id
