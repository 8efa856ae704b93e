-- The replacements among the shop writes.
SELECT * FROM shop_writes WHERE op = 'replace'
