-- The sellers after their last disable or enable order.
WITH orders AS (
    SELECT seller_id AS id, arg_max(CASE form WHEN 'seller_down' THEN 1 ELSE 0 END, post_id) AS flag
    FROM form_posts WHERE form IN ('seller_down', 'seller_up') GROUP BY seller_id
)
SELECT id, name, created_at, updated_at, remark_score, coalesce(flag, s.disabled_flag) AS disabled_flag,
       coalesce(flag <> s.disabled_flag, false) AS changed
FROM sellers s
LEFT JOIN orders USING (id)
