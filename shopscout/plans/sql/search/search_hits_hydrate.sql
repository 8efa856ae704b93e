-- Every hit as a whole shop, with its seller and category nested.
-- uses: ranked_hits
SELECT request_id, pos, shop_id, distance_m, s.created_at, s.updated_at, s.name, s.remark_score, s.price_per_man,
       s.latitude, s.longitude, s.category_id, s.tags, s.start_time, s.end_time, s.address, s.seller_id, s.icon_url,
       struct_pack(e.id, e.name, e.created_at, e.updated_at, e.remark_score, e.disabled_flag) AS seller,
       struct_pack(c.id, c.created_at, c.updated_at, c.name, c.icon_url, c.sort_weight) AS category
FROM ranked_hits
JOIN shops s ON s.id = shop_id
JOIN sellers e ON e.id = s.seller_id
JOIN categories c ON c.id = s.category_id
