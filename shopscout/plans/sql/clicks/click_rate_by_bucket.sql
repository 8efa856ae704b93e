-- The click rate of each combination of feature buckets.
-- uses: usable_impressions
SELECT age_bucket, gender, price_bucket, floor(remark_score)::INT AS score_bucket,
       count(*) AS shown, sum(is_click)::BIGINT AS clicked, avg(is_click) AS click_rate,
       greatest(avg(is_click), 1 - avg(is_click)) AS majority_accuracy
FROM usable_impressions
GROUP BY ALL
