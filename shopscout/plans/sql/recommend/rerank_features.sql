-- The click features of every member and each shop on their list.
-- uses: member_entries
SELECT user_id, recall_pos, shop_id,
       CASE WHEN s.id IS NOT NULL THEN
           [coalesce(flag::DOUBLE, 0)
            FOR flag IN [age < 20, age BETWEEN 20 AND 34, age BETWEEN 35 AND 49, age >= 50, gender = 1, gender = 2]]
           || [least(1, greatest(0, remark_score::DOUBLE / 5))]
           || [price_per_man < 50, price_per_man BETWEEN 50 AND 99, price_per_man BETWEEN 100 AND 199,
               price_per_man >= 200]::DOUBLE[]
       END AS features
FROM member_entries
JOIN members m ON m.id = user_id
LEFT JOIN shops s ON s.id = shop_id
