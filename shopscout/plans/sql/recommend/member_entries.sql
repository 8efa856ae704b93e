-- Every entry of every member's list.
-- uses: recall_with_default
SELECT user_id, generate_subscripts(shop_ids, 1)::INT AS recall_pos, unnest(shop_ids) AS shop_id
FROM recall_with_default
