-- The terms of each keyword that ask for a category.
-- uses: fine_terms
SELECT text AS keyword, term, min(category_id) AS category_id
FROM fine_terms
JOIN lexicon ON word = term
WHERE category_id IS NOT NULL AND text IN (SELECT keyword FROM shop_requests)
GROUP BY text, term
