-- The sizes of the four catalogue tables.
SELECT (SELECT count(*) FROM members) AS user_count,
       (SELECT count(*) FROM shops) AS shop_count,
       (SELECT count(*) FROM categories) AS category_count,
       (SELECT count(*) FROM sellers) AS seller_count
