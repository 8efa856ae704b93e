-- The number of searchable shops per category and tag.
-- uses: indexed_shops
SELECT category_id, tag, count(*) AS num
FROM (SELECT category_id, unnest(list_distinct(tag_list)) AS tag FROM indexed_shops WHERE seller_disabled_flag = 0)
GROUP BY category_id, tag
