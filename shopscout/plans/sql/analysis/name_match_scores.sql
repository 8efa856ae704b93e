-- The ten best names for each keyword by text score.
-- uses: text_scores
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY round(text_score, 6) DESC, shop_id)::INT AS pos,
       shop_id, text_score
FROM text_scores
QUALIFY pos <= 10
