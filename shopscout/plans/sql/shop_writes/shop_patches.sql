-- The patches among the shop writes.
SELECT * FROM shop_writes WHERE op = 'patch'
