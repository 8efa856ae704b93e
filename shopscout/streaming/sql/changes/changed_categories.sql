-- What documents need of the categories after the change feed.
-- uses: change_latest, final_cells
SELECT id, name FROM categories WHERE id NOT IN (SELECT row_id FROM change_latest WHERE table_name = 'category')
UNION ALL
SELECT id, coalesce(max(text) FILTER (cell = 'name'), '') FROM final_cells WHERE table_name = 'category' GROUP BY id
