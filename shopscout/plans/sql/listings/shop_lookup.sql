-- The shops that were shown, with their parents nested.
SELECT s.id, s.name, s.remark_score, price_per_man, tags, address, seller, category
FROM shops s
LEFT JOIN (SELECT id, struct_pack(id, name, remark_score, disabled_flag) AS seller FROM sellers) e
       ON e.id = s.seller_id
LEFT JOIN (SELECT id, struct_pack(id, name, icon_url, sort_weight) AS category FROM categories) c
       ON c.id = s.category_id
WHERE s.id IN (SELECT shop_id FROM impressions)
