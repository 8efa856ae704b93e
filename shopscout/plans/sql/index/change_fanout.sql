-- The document rewrites that the changes of each row cause.
-- uses: indexed_shops, change_latest
SELECT table_name, row_id, changes, count(id) AS documents, changes * count(id) AS rewrites
FROM change_latest
LEFT JOIN (
    SELECT id, unnest(['shop', 'seller', 'category']) AS table_name, unnest([id, seller_id, category_id]) AS row_id
    FROM indexed_shops) USING (table_name, row_id)
GROUP BY table_name, row_id, changes
