-- The weighted BM25 score of every keyword and shop that share a term.
-- uses: keyword_terms, name_postings, term_statistics
SELECT keyword, shop_id,
       0.1 * sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_len / avg_len))) AS text_score
FROM keyword_terms
JOIN name_postings USING (term)
JOIN term_statistics USING (term)
GROUP BY keyword, shop_id
