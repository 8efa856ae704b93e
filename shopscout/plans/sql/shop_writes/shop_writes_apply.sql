-- The shops after all replacements, patches, upserts and deletes.
-- uses: trimmed_writes
WITH writes AS (
    SELECT * FROM trimmed_writes
    WHERE shop_id IS NOT NULL
      AND (op IN ('patch', 'upsert', 'delete')
           OR op = 'replace' AND name || tags || start_time || end_time || address || icon_url || remark_score
               || price_per_man || latitude || longitude || category_id || seller_id IS NOT NULL)
), since_delete AS (
    SELECT * FROM writes w
    WHERE NOT EXISTS (
        SELECT 1 FROM writes d WHERE d.op = 'delete' AND d.shop_id = w.shop_id AND d.write_id >= w.write_id)
), kept AS (
    SELECT * FROM shops WHERE id NOT IN (SELECT shop_id FROM writes WHERE op = 'delete')
), starts AS (
    SELECT *, NULL AS first_write FROM kept
    UNION ALL
    SELECT shop_id, arg_min(submitted_at, write_id), NULL, '', 0.0, 0, 0.0, 0.0, 0, '', '', '', '', 0, '', min(write_id)
    FROM since_delete
    WHERE op = 'upsert' AND shop_id NOT IN (SELECT id FROM kept)
    GROUP BY shop_id
), states AS (
    SELECT * EXCLUDE (first_write), 0 AS step FROM starts
    UNION ALL BY NAME
    SELECT id, submitted_at AS updated_at, w.* EXCLUDE (write_id, submitted_at, op, shop_id),
           row_number() OVER (ORDER BY write_id) AS step
    FROM since_delete w
    JOIN starts ON id = shop_id AND (first_write IS NULL OR write_id >= first_write)
)
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, step)), step) FROM states GROUP BY id
