-- The stored or default list for every recommendation request, once.
-- uses: recall_lists_compact
SELECT request_id,
       CASE WHEN NOT placed THEN 'rejected' WHEN own.ids IS NOT NULL THEN 'own'
            WHEN fallback.ids IS NOT NULL THEN 'default' ELSE 'none' END AS source,
       CASE WHEN placed THEN coalesce(own.ids, fallback.ids, []) END AS shop_ids
FROM (
    SELECT DISTINCT request_id, user_id, latitude IS NOT NULL AND longitude IS NOT NULL AS placed
    FROM shop_requests WHERE endpoint = 'recommend') r
LEFT JOIN recall_lists_compact own ON own.user_id = r.user_id
LEFT JOIN recall_lists_compact fallback ON fallback.user_id = 9999999
