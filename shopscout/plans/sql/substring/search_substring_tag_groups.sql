-- The substring matches of each distinct search by their whole tags text.
-- uses: answerable_searches, substring_matches
SELECT request_id, tags, count(*) AS num
FROM substring_matches
WHERE request_id IN (SELECT min(request_id) FROM answerable_searches GROUP BY keyword, category_id, tags)
GROUP BY request_id, tags
