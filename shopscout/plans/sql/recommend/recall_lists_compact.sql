-- Each user's latest list, decoded and encoded again.
WITH decoded AS (
    SELECT user_id, written_at,
           [trim(piece, ' ')::BIGINT FOR piece IN string_split(coalesce(shop_ids, ''), ',')
            IF regexp_full_match(piece, ' *[+-]?[0-9]+ *') AND try_cast(trim(piece, ' ') AS BIGINT) IS NOT NULL] AS ids
    FROM recall_lists
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, shop_ids DESC NULLS LAST) = 1
)
SELECT *, coalesce(array_to_string(ids, ','), '') AS shop_ids FROM decoded
