-- The distinct search requests with a keyword and a position.
SELECT DISTINCT *
FROM shop_requests
WHERE endpoint = 'search' AND keyword <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
