-- The great-circle angle between every request with a position and every shop.
SELECT request_id, id AS shop_id,
       2 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(r.latitude::DOUBLE - s.latitude::DOUBLE) / 2), 2)
           + cos(radians(r.latitude::DOUBLE)) * cos(radians(s.latitude::DOUBLE))
             * pow(sin(radians(r.longitude::DOUBLE - s.longitude::DOUBLE) / 2), 2))))) AS angle
FROM (SELECT DISTINCT request_id, latitude, longitude FROM shop_requests) r, shops s
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
