-- Each request's first ten shops under the substring search and the relevance search, compared.
-- uses: answerable_searches, search_substring, ranked_hits
WITH hits AS (
    SELECT request_id, shop_id, o.pos AS old_pos, n.pos AS new_pos
    FROM (SELECT * FROM search_substring WHERE pos <= 10) o
    FULL JOIN ranked_hits n USING (request_id, shop_id)
)
SELECT request_id, count(old_pos)::INT AS old_hits, count(new_pos)::INT AS new_hits,
       count(old_pos + new_pos)::INT AS shared,
       max(shop_id) FILTER (WHERE old_pos = 1) AS old_first,
       max(shop_id) FILTER (WHERE new_pos = 1) AS new_first
FROM answerable_searches
LEFT JOIN hits USING (request_id)
GROUP BY request_id
