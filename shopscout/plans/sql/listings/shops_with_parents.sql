-- Every shop with the names of its parents, where they exist.
SELECT s.*, e.name AS seller_name, c.name AS category_name
FROM shops s
LEFT JOIN sellers e ON e.id = s.seller_id
LEFT JOIN categories c ON c.id = s.category_id
