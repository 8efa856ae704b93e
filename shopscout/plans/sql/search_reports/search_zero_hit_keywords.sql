-- The keywords with requests that have no candidate.
-- uses: answerable_searches, search_candidates, indexed_shops, text_scores, keyword_categories
WITH unfiltered AS (
    SELECT keyword, id FROM text_scores JOIN indexed_shops ON id = shop_id WHERE seller_disabled_flag = 0
    UNION
    SELECT keyword, id FROM keyword_categories JOIN indexed_shops USING (category_id) WHERE seller_disabled_flag = 0
)
SELECT keyword, count(*) AS requests, count(*) FILTER (WHERE total = 0) AS zero_hit_requests,
       (SELECT count(*) FROM unfiltered u WHERE u.keyword = r.keyword) AS unfiltered_total
FROM answerable_searches r
JOIN search_candidates USING (request_id)
GROUP BY keyword
HAVING zero_hit_requests > 0
