-- The coarse cut of every keyword, with synonyms.
-- uses: synonym_pairs
WITH RECURSIVE keywords AS (
    SELECT DISTINCT keyword FROM shop_requests WHERE keyword IS NOT NULL
), runs AS (
    SELECT DISTINCT keyword, unnest(regexp_extract_all(keyword, '[\x{4e00}-\x{9fff}]+')) AS run FROM keywords
), longest AS (
    SELECT keyword, run, place, coalesce(max(length(word)), 1) AS size
    FROM (SELECT keyword, run, unnest(range(1, length(run) + 1)) AS place FROM runs)
    LEFT JOIN lexicon ON substr(run, place, 1) = substr(word, 1, 1) AND substr(run, place, length(word)) = word
    GROUP BY keyword, run, place
), cut AS (
    SELECT * FROM longest WHERE place = 1
    UNION ALL
    SELECT l.* FROM cut c JOIN longest l ON l.keyword = c.keyword AND l.run = c.run AND l.place = c.place + c.size
), typed AS (
    SELECT keyword, lower(unnest(regexp_extract_all(keyword, '[A-Za-z0-9]+'))) AS term FROM keywords
    UNION
    SELECT keyword, substr(run, place, size) FROM cut
), added AS (
    SELECT keyword, synonym AS term FROM typed JOIN synonym_pairs ON word = term
    EXCEPT
    SELECT keyword, term FROM typed
)
SELECT keyword, term, false AS is_synonym FROM typed
UNION ALL
SELECT keyword, term, true FROM added
