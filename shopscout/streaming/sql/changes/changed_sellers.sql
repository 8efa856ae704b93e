-- What documents need of the sellers after the change feed.
-- uses: change_latest, final_cells
SELECT id, name, remark_score, disabled_flag
FROM sellers
WHERE id NOT IN (SELECT row_id FROM change_latest WHERE table_name = 'seller')
UNION ALL
SELECT id,
       coalesce(max(text) FILTER (cell = 'name'), ''),
       coalesce(max(try_cast(number AS DECIMAL(2, 1))) FILTER (cell = 'remark_score' AND decimals <= 1), 0.0),
       coalesce(max(try_cast(number AS INT)) FILTER (cell = 'disabled_flag' AND decimals = 0), 0)
FROM final_cells
WHERE table_name = 'seller'
GROUP BY id
