-- The impressions that can be encoded, with their buckets.
SELECT *,
       CASE WHEN age < 20 THEN 0 WHEN age < 35 THEN 1 WHEN age < 50 THEN 2 ELSE 3 END AS age_bucket,
       CASE WHEN price_per_man < 50 THEN 0 WHEN price_per_man < 100 THEN 1 WHEN price_per_man < 200 THEN 2 ELSE 3 END
           AS price_bucket
FROM impressions
WHERE age >= 0 AND price_per_man >= 0 AND gender IN ('M', 'F') AND is_click IN (0, 1)
  AND remark_score BETWEEN 0 AND 5 AND NOT isnan(remark_score)
