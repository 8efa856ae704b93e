-- Corpus statistics of every name term.
-- uses: name_postings
WITH corpus AS (
    SELECT count(*) AS n_docs, avg(doc_len) AS avg_len FROM (SELECT DISTINCT shop_id, doc_len FROM name_postings)
)
SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf, n_docs, avg_len,
       ln(1 + (n_docs - count(*) + 0.5::DOUBLE) / (count(*) + 0.5::DOUBLE)) AS idf
FROM name_postings, corpus
GROUP BY term, n_docs, avg_len
