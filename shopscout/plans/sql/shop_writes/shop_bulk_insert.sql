-- The shops after the imports.
-- uses: trimmed_writes
SELECT * FROM shops
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shops) + row_number() OVER (ORDER BY write_id), submitted_at, submitted_at,
       coalesce(name, ''), coalesce(remark_score, 0.0), coalesce(price_per_man, 0), coalesce(latitude, 0.0),
       coalesce(longitude, 0.0), coalesce(category_id, 0), coalesce(tags, ''), coalesce(start_time, ''),
       coalesce(end_time, ''), coalesce(address, ''), coalesce(seller_id, 0), coalesce(icon_url, '')
FROM trimmed_writes
WHERE op = 'import'
