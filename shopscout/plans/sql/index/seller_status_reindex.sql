-- The indexed shops whose seller ends with another flag.
-- uses: indexed_shops, seller_status_change
SELECT s.id AS shop_id, seller_id, seller_disabled_flag AS old_flag, disabled_flag AS new_flag,
       CASE WHEN disabled_flag = 0 THEN 'shown' WHEN seller_disabled_flag = 0 THEN 'hidden' ELSE 'none' END AS effect
FROM indexed_shops s
JOIN seller_status_change e ON e.id = s.seller_id
WHERE changed
