-- Every search request with every shop whose name holds its keyword and that passes its filters.
-- uses: answerable_searches
WITH folded_requests AS (
    SELECT *, translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM answerable_searches
), folded_shops AS (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM shops
)
SELECT request_id, orderby, id AS shop_id, s.tags, price_per_man
FROM folded_requests r, folded_shops s
WHERE s.folded LIKE '%' || r.folded || '%'
  AND (r.category_id IS NULL OR r.category_id = s.category_id)
  AND (r.tags IS NULL OR r.tags = s.tags)
