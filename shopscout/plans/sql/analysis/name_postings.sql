-- The inverted index of shop names.
-- uses: indexed_shops, fine_terms
SELECT term, id AS shop_id, tf, doc_len
FROM indexed_shops
JOIN fine_terms ON text = name
