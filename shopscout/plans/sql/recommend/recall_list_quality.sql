-- The unknown, disabled and liked shops of every stored list.
-- uses: recall_lists_compact, valid_ratings
WITH entries AS (
    SELECT user_id, unnest(list_distinct(ids)) AS shop_id FROM recall_lists_compact
), likes AS (
    SELECT DISTINCT user_id, shop_id FROM valid_ratings WHERE rating >= 4
), disabled AS (
    SELECT s.id AS shop_id FROM shops s JOIN sellers e ON e.id = s.seller_id WHERE disabled_flag = 1
), counted AS (
    SELECT user_id,
           (SELECT count(*) FROM entries e WHERE e.user_id = l.user_id) AS listed,
           (SELECT count(*) FROM entries e ANTI JOIN shops ON id = shop_id WHERE e.user_id = l.user_id)
               AS unknown_shops,
           (SELECT count(*) FROM entries e JOIN disabled USING (shop_id) WHERE e.user_id = l.user_id) AS disabled_shops,
           (SELECT count(*) FROM likes k WHERE k.user_id = l.user_id) AS liked,
           (SELECT count(*) FROM entries e JOIN likes USING (user_id, shop_id) WHERE e.user_id = l.user_id) AS hits
    FROM recall_lists_compact l
)
SELECT *, hits / nullif(listed, 0) AS hit_share, hits / nullif(liked, 0) AS liked_share FROM counted
