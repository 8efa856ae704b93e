-- The ten best name matches of each request when implied categories raise the score.
-- uses: scored_candidates
WITH boosted AS (
    SELECT request_id, shop_id, (3 * mentions)::INT AS boost, score + 3 * mentions AS score
    FROM scored_candidates
    WHERE orderby IS NULL AND by_name
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, shop_id)::INT AS pos,
       shop_id, boost, score
FROM boosted
QUALIFY pos <= 10
