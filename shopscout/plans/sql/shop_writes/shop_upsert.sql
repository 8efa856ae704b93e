-- The shops after the upserts alone.
-- uses: shop_upserts as shop_writes, shop_writes_apply
SELECT * FROM shop_writes_apply
