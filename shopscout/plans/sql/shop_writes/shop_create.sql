-- The outcome of every form for a new shop.
-- uses: trimmed_writes
WITH checked AS (
    SELECT *, nullif(concat_ws(',',
               CASE WHEN coalesce(name, '') = '' THEN 'name' END,
               CASE WHEN price_per_man IS NULL THEN 'price_per_man' END,
               CASE WHEN latitude IS NULL THEN 'latitude' END,
               CASE WHEN longitude IS NULL THEN 'longitude' END,
               CASE WHEN category_id IS NULL THEN 'category_id' END,
               CASE WHEN coalesce(start_time, '') = '' THEN 'start_time' END,
               CASE WHEN coalesce(end_time, '') = '' THEN 'end_time' END,
               CASE WHEN coalesce(address, '') = '' THEN 'address' END,
               CASE WHEN seller_id IS NULL THEN 'seller_id' END,
               CASE WHEN coalesce(icon_url, '') = '' THEN 'icon_url' END), '') AS bad_fields
    FROM trimmed_writes WHERE op = 'create'
), decided AS (
    SELECT w.*, e.name AS seller_name, c.name AS category_name,
           CASE WHEN bad_fields IS NOT NULL THEN 'invalid' WHEN e.id IS NULL THEN 'seller_missing'
                WHEN e.disabled_flag = 1 THEN 'seller_disabled' WHEN c.id IS NULL THEN 'category_missing'
                ELSE 'created' END AS status
    FROM checked w
    LEFT JOIN sellers e ON e.id = w.seller_id
    LEFT JOIN categories c ON c.id = w.category_id
), created AS (
    SELECT write_id, (SELECT coalesce(max(id), 0) FROM shops) + row_number() OVER (ORDER BY write_id) AS id,
           name, '' AS tags, submitted_at AS created_at, seller_name, category_name
    FROM decided WHERE status = 'created'
)
SELECT write_id, status, bad_fields, created.* EXCLUDE (write_id)
FROM decided
LEFT JOIN created USING (write_id)
