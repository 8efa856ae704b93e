-- Every request's hits, once.
-- uses: ranked_hits
SELECT * FROM ranked_hits
