-- The verdict on every rating line.
-- uses: line_pieces
SELECT line_id,
       CASE WHEN len(pieces) < 3 THEN 'short' WHEN list_count(integers[:3]) < 3 THEN 'not_number'
            WHEN integers[3] NOT BETWEEN 0 AND 5 THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN integers[1] END AS user_id,
       CASE WHEN status = 'ok' THEN integers[2] END AS shop_id,
       CASE WHEN status = 'ok' THEN integers[3] END::INT AS rating
FROM line_pieces
WHERE file_kind = 'rating'
