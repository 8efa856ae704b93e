-- The ratings of the lines that are ok.
-- uses: ratings_file_load
SELECT line_id, user_id, shop_id, rating FROM ratings_file_load WHERE status = 'ok'
