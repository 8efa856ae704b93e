-- The ten most frequent tags among each request's candidates.
-- uses: scored_candidates
WITH counted AS (
    SELECT request_id, tag, count(*) AS num
    FROM (SELECT request_id, unnest(list_distinct(tag_list)) AS tag FROM scored_candidates)
    GROUP BY request_id, tag
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY num DESC, tag)::INT AS pos, tag, num
FROM counted
QUALIFY pos <= 10
