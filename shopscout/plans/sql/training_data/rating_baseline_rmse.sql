-- The error of predicting each rating by the mean of the others in its group.
-- uses: valid_ratings
WITH grouped AS (
    SELECT rating, unnest(['overall', 'user', 'shop']) AS baseline, unnest([0, user_id, shop_id]) AS key
    FROM valid_ratings
), predicted AS (
    SELECT baseline, rating, (sum(rating) OVER same - rating) / nullif(count(*) OVER same - 1, 0) AS prediction
    FROM grouped WINDOW same AS (PARTITION BY baseline, key)
)
SELECT baseline, count(prediction) AS scored, count(rating) - count(prediction) AS skipped,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM (VALUES ('overall'), ('user'), ('shop')) baselines (baseline)
LEFT JOIN predicted USING (baseline)
GROUP BY baseline
