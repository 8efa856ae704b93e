-- The shops whose seller and category exist.
SELECT s.*, c.name AS category_name, e.name AS seller_name,
       e.remark_score AS seller_remark_score, e.disabled_flag AS seller_disabled_flag,
       regexp_extract_all(s.tags, '[^ \x09-\x0d\x{3000}]+') AS tag_list
FROM shops s
JOIN categories c ON c.id = s.category_id
JOIN sellers e ON e.id = s.seller_id
