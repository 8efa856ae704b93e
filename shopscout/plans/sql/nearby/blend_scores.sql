-- The distance and nearness blend of every request with a position and every shop.
-- uses: request_angles
SELECT request_id, shop_id, ceil(1 + angle * 6378137)::INT AS distance_m,
       0.95 / nullif(log10(distance_m), 0) + 0.01 * remark_score::DOUBLE AS score
FROM request_angles
JOIN shops ON id = shop_id
