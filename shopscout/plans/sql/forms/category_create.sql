-- The outcome of every form for a new category.
-- uses: trimmed_posts
WITH checked AS (
    SELECT *, name IS NOT NULL AND icon_url IS NOT NULL AND sort_weight IS NOT NULL AS complete
    FROM trimmed_posts WHERE form = 'category_create'
), created AS (
    SELECT post_id, (SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY post_id) AS id,
           name, icon_url, sort_weight, submitted_at AS created_at
    FROM checked
    WHERE post_id IN (SELECT min(post_id) FROM checked WHERE complete GROUP BY name)
      AND name NOT IN (SELECT name FROM categories)
)
SELECT post_id, CASE WHEN NOT complete THEN 'invalid' WHEN id IS NULL THEN 'duplicate' ELSE 'created' END AS status,
       created.* EXCLUDE (post_id)
FROM checked
LEFT JOIN created USING (post_id)
