-- The verdict on every line of raw click features.
-- uses: line_pieces
WITH typed AS (
    SELECT line_id, len(pieces) AS size, integers[1] AS user_id, try_cast(integers[2] AS INT) AS age,
           pieces[3] AS gender, integers[4] AS shop_id, reals[5] AS remark_score,
           try_cast(integers[6] AS INT) AS price_per_man, try_cast(integers[7] AS INT) AS is_click
    FROM line_pieces WHERE file_kind = 'raw_feature'
), decided AS (
    SELECT line_id,
           CASE WHEN size < 7 THEN 'short'
                WHEN list_count([user_id, age, shop_id, remark_score, price_per_man, is_click]) < 6 THEN 'not_number'
                WHEN remark_score NOT BETWEEN 0 AND 5 OR is_click NOT IN (0, 1) THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT j.*, t.* EXCLUDE (line_id, size)
FROM decided j
LEFT JOIN typed t ON t.line_id = CASE WHEN status = 'ok' THEN j.line_id END
