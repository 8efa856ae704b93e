-- The shops after the replacements alone.
-- uses: shop_replacements as shop_writes, shop_writes_apply
SELECT * FROM shop_writes_apply
