-- The stored shops that would fail the checks for a new shop.
SELECT s.id AS shop_id, seller_id, category_id,
       CASE WHEN e.id IS NULL THEN 'seller_missing'
            WHEN e.disabled_flag = 1 THEN 'seller_disabled'
            WHEN c.id IS NULL THEN 'category_missing' END AS reason,
       e.id IS NOT NULL AND c.id IS NOT NULL AS indexed
FROM shops s
LEFT JOIN sellers e ON e.id = s.seller_id
LEFT JOIN categories c ON c.id = s.category_id
WHERE reason IS NOT NULL
