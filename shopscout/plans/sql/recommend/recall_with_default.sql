-- Every member's own list, or else the default one.
-- uses: recall_lists_compact
SELECT id AS user_id,
       CASE WHEN own.ids IS NOT NULL THEN 'own' WHEN fallback.ids IS NOT NULL THEN 'default' ELSE 'none' END AS source,
       coalesce(own.ids, fallback.ids, []) AS shop_ids
FROM members
LEFT JOIN recall_lists_compact own ON own.user_id = id
LEFT JOIN recall_lists_compact fallback ON fallback.user_id = 9999999
