-- What the default export selects.
-- uses: shops_with_parents
SELECT id, name, tags, remark_score, price_per_man, created_at, seller_name, category_name FROM shops_with_parents
