-- The shops after the change feed.
-- uses: change_latest, final_cells
SELECT * FROM shops WHERE id NOT IN (SELECT row_id FROM change_latest WHERE table_name = 'shop')
UNION ALL
SELECT id,
       max(time) FILTER (cell = 'created_at'),
       max(time) FILTER (cell = 'updated_at'),
       coalesce(max(text) FILTER (cell = 'name'), ''),
       coalesce(max(try_cast(number AS DECIMAL(2, 1))) FILTER (cell = 'remark_score' AND decimals <= 1), 0.0),
       coalesce(max(try_cast(number AS INT)) FILTER (cell = 'price_per_man' AND decimals = 0), 0),
       coalesce(max(try_cast(number AS DECIMAL(10, 6))) FILTER (cell = 'latitude' AND decimals <= 6), 0.0),
       coalesce(max(try_cast(number AS DECIMAL(10, 6))) FILTER (cell = 'longitude' AND decimals <= 6), 0.0),
       coalesce(max(try_cast(number AS BIGINT)) FILTER (cell = 'category_id' AND decimals = 0), 0),
       coalesce(max(text) FILTER (cell = 'tags'), ''),
       coalesce(max(text) FILTER (cell = 'start_time'), ''),
       coalesce(max(text) FILTER (cell = 'end_time'), ''),
       coalesce(max(text) FILTER (cell = 'address'), ''),
       coalesce(max(try_cast(number AS BIGINT)) FILTER (cell = 'seller_id' AND decimals = 0), 0),
       coalesce(max(text) FILTER (cell = 'icon_url'), '')
FROM final_cells
WHERE table_name = 'shop'
GROUP BY id
