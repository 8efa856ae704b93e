-- The inverted index of shop tags.
-- uses: indexed_shops
SELECT tag, id AS shop_id, count(*)::INT AS tf, count(*) OVER (PARTITION BY tag) AS df
FROM (SELECT id, unnest(tag_list) AS tag FROM indexed_shops)
GROUP BY tag, id
