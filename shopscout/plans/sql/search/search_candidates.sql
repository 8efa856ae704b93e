-- The size of each request's candidate set.
-- uses: answerable_searches, scored_candidates
SELECT request_id,
       count(*) FILTER (WHERE c.by_name) AS by_name,
       count(*) FILTER (WHERE NOT c.by_name) AS by_category,
       count(shop_id) AS total, min(shop_id) AS min_shop_id, max(shop_id) AS max_shop_id
FROM answerable_searches
LEFT JOIN scored_candidates c USING (request_id)
GROUP BY request_id
