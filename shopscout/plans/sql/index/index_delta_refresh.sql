-- The documents of the shops that a change names, directly or through a parent.
-- uses: index_documents_build, change_latest
SELECT *
FROM index_documents_build
WHERE id IN (SELECT row_id FROM change_latest WHERE table_name = 'shop')
   OR seller_id IN (SELECT row_id FROM change_latest WHERE table_name = 'seller')
   OR category_id IN (SELECT row_id FROM change_latest WHERE table_name = 'category')
