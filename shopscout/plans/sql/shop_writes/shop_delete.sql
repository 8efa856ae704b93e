-- The shops after the deletes alone.
-- uses: shop_deletes as shop_writes, shop_writes_apply
SELECT * FROM shop_writes_apply
