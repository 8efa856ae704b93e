-- The shops after the patches alone.
-- uses: shop_patches as shop_writes, shop_writes_apply
SELECT * FROM shop_writes_apply
