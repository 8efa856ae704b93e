-- The twenty shops with the most users, as the default list.
-- uses: valid_ratings
WITH popular AS (
    SELECT shop_id, count(DISTINCT user_id) AS users
    FROM valid_ratings
    WHERE rating > 0 AND shop_id IN (SELECT id FROM shops)
    GROUP BY shop_id
    ORDER BY users DESC, shop_id
    LIMIT 20
)
SELECT 9999999::BIGINT AS user_id,
       coalesce(string_agg(shop_id, ',' ORDER BY users DESC, shop_id), '') AS shop_ids,
       coalesce(list(users ORDER BY users DESC, shop_id), []) AS user_counts
FROM popular
