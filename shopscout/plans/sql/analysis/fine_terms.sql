-- The fine cut with synonyms, counted per text and term.
-- uses: synonym_pairs, fine_tokens
WITH terms AS (
    SELECT text, token AS term FROM fine_tokens
    UNION ALL
    SELECT text, synonym FROM fine_tokens JOIN synonym_pairs ON word = token
)
SELECT text, term, count(*)::INT AS tf, doc_len
FROM terms
JOIN (SELECT text, count(*)::INT AS doc_len FROM fine_tokens GROUP BY text) USING (text)
GROUP BY text, term, doc_len
