-- The dictionary-free tokens of every shop name.
WITH words AS (
    SELECT id, lower(unnest(regexp_extract_all(name, '[A-Za-z0-9]+'))) AS token FROM shops
), places AS (
    SELECT id, run, unnest(range(1, length(run) + 1)) AS place
    FROM (SELECT id, unnest(regexp_extract_all(name, '[\x{4e00}-\x{9fff}]+')) AS run FROM shops)
), shared AS (
    SELECT id, token FROM words
    UNION ALL
    SELECT id, substr(run, place, 2) FROM places WHERE place < length(run)
), tokens AS (
    SELECT id, unnest(['fine', 'coarse']) AS mode, token FROM shared
    UNION ALL
    SELECT id, 'fine', substr(run, place, 1) FROM places
    UNION ALL
    SELECT id, 'coarse', run FROM places WHERE length(run) = 1
)
SELECT id AS shop_id, mode, token, count(*)::INT AS tf FROM tokens GROUP BY ALL
