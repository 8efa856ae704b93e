-- Every member's list in the order of click rates.
-- uses: member_entries
SELECT user_id, recall_pos, shop_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, recall_pos)::INT AS pos
FROM member_entries
LEFT JOIN (SELECT shop_id, avg(is_click) AS score FROM impressions WHERE is_click IN (0, 1) GROUP BY shop_id)
    USING (shop_id)
