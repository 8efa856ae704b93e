-- The fine cut of every shop name and keyword, one row per occurrence.
WITH texts AS (
    SELECT name AS text FROM shops UNION SELECT keyword FROM shop_requests
), letters AS (
    SELECT text, unnest(range(1, length(text) + 1)) AS place FROM texts
), occurrences AS (
    SELECT text, place, word
    FROM letters
    JOIN (SELECT DISTINCT word FROM lexicon WHERE regexp_full_match(word, '[\x{4e00}-\x{9fff}]+'))
      ON substr(text, place, 1) = substr(word, 1, 1) AND substr(text, place, length(word)) = word
), uncovered AS (
    SELECT text, place FROM letters WHERE regexp_full_match(substr(text, place, 1), '[\x{4e00}-\x{9fff}]')
    EXCEPT
    SELECT text, unnest(range(place, place + length(word))) FROM occurrences
)
SELECT text, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token FROM texts
UNION ALL
SELECT text, word FROM occurrences
UNION ALL
SELECT text, substr(text, place, 1) FROM uncovered
