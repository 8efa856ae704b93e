-- The whole answer to each search request.
-- uses: answerable_searches, ranked_hits, search_tag_facets
WITH hits AS (
    SELECT request_id, list(shop_id ORDER BY pos) AS shop_ids, list(distance_m ORDER BY pos) AS distances_m
    FROM ranked_hits GROUP BY request_id
), facets AS (
    SELECT request_id, list(tag ORDER BY pos) AS tags, list(num ORDER BY pos) AS tag_counts
    FROM search_tag_facets GROUP BY request_id
)
SELECT request_id, 'ok' AS status,
       coalesce(shop_ids, []) AS shop_ids, coalesce(distances_m, []) AS distances_m,
       coalesce(facets.tags, []) AS tags, coalesce(tag_counts, []) AS tag_counts,
       (SELECT coalesce(list(id ORDER BY sort_weight DESC, id), []) FROM categories) AS category_ids
FROM answerable_searches
LEFT JOIN hits USING (request_id)
LEFT JOIN facets USING (request_id)
UNION ALL
SELECT DISTINCT request_id, 'rejected', NULL, NULL, NULL, NULL, NULL
FROM shop_requests
WHERE endpoint = 'search' AND request_id NOT IN (SELECT request_id FROM answerable_searches)
