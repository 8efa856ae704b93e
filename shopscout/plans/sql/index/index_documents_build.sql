-- One search document per indexed shop.
-- uses: indexed_shops
SELECT id, name, tags, latitude::VARCHAR || ',' || longitude::VARCHAR AS location,
       remark_score::DOUBLE AS remark_score, price_per_man, category_id, category_name,
       seller_id, seller_remark_score::DOUBLE AS seller_remark_score, seller_disabled_flag
FROM indexed_shops
