-- The features and label of every usable impression.
-- uses: usable_impressions
SELECT impression_id,
       [(age_bucket = n)::DOUBLE FOR n IN range(4)]
           || [(gender = 'M')::DOUBLE, (gender = 'F')::DOUBLE]
           || [coalesce((remark_score - low) / nullif(high - low, 0), 0)]
           || [(price_bucket = n)::DOUBLE FOR n IN range(4)] AS features,
       is_click::DOUBLE AS label
FROM usable_impressions, (SELECT min(remark_score) AS low, max(remark_score) AS high FROM usable_impressions)
