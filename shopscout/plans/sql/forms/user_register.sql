-- The outcome of every registration form.
-- uses: trimmed_posts
WITH checked AS (
    SELECT *, nullif(concat_ws(',',
               CASE WHEN telphone IS NULL THEN 'telphone' END, CASE WHEN digest IS NULL THEN 'password' END,
               CASE WHEN nick_name IS NULL THEN 'nick_name' END, CASE WHEN gender IS NULL THEN 'gender' END), '')
           AS bad_fields
    FROM trimmed_posts WHERE form = 'register'
), created AS (
    SELECT post_id, (SELECT coalesce(max(id), 0) FROM members) + row_number() OVER (ORDER BY post_id) AS id,
           telphone, digest AS password, nick_name, gender, submitted_at AS created_at
    FROM checked
    WHERE post_id IN (SELECT min(post_id) FROM checked WHERE bad_fields IS NULL GROUP BY telphone)
      AND telphone NOT IN (SELECT telphone FROM members)
)
SELECT post_id,
       CASE WHEN bad_fields IS NOT NULL THEN 'invalid' WHEN id IS NULL THEN 'duplicate' ELSE 'created' END AS status,
       bad_fields, created.* EXCLUDE (post_id)
FROM checked
LEFT JOIN created USING (post_id)
