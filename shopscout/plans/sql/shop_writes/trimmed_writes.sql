-- The shop writes with their text trimmed.
SELECT write_id, submitted_at, op, shop_id, remark_score, price_per_man, latitude, longitude, category_id, seller_id,
       regexp_replace(
           COLUMNS('^(name|tags|start_time|end_time|address|icon_url)$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           AS "\0"
FROM shop_writes
