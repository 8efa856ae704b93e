-- Each category's ten most frequent tags.
-- uses: indexed_shops, category_tag_counts
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY num DESC, tag)::INT AS pos, tag, num,
       (SELECT count(*) FROM indexed_shops s WHERE s.category_id = c.category_id AND seller_disabled_flag = 0)
           AS shop_count
FROM category_tag_counts c
QUALIFY pos <= 10
