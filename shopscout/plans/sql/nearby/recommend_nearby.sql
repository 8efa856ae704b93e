-- The twenty best shops for each recommendation request.
-- uses: blend_scores, shops_with_parents
WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC NULLS LAST, shop_id)::INT AS pos
    FROM blend_scores
    WHERE request_id IN (SELECT request_id FROM shop_requests WHERE endpoint = 'recommend')
    QUALIFY pos <= 20
)
SELECT request_id, pos, shop_id, name, category_name, seller_name, distance_m, score
FROM best
JOIN shops_with_parents ON id = shop_id
