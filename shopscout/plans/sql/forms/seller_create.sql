-- The outcome of every form for a new seller.
-- uses: trimmed_posts
WITH created AS (
    SELECT post_id, (SELECT coalesce(max(id), 0) FROM sellers) + row_number() OVER (ORDER BY post_id) AS id,
           name, 0.0 AS remark_score, 0 AS disabled_flag, submitted_at AS created_at, submitted_at AS updated_at
    FROM trimmed_posts WHERE form = 'seller_create' AND name IS NOT NULL
)
SELECT post_id, CASE WHEN id IS NULL THEN 'invalid' ELSE 'created' END AS status, created.* EXCLUDE (post_id)
FROM trimmed_posts
LEFT JOIN created USING (post_id)
WHERE form = 'seller_create'
