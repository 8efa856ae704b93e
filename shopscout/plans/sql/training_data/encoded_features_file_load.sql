-- The verdict on every line of encoded click features.
-- uses: line_pieces
SELECT line_id,
       CASE WHEN len(pieces) < 12 THEN 'short' WHEN list_count(reals[:12]) < 12 THEN 'not_number'
            WHEN list_min(reals[:11]) < 0 OR list_max(reals[:11]) > 1 OR reals[12] NOT IN (0, 1) THEN 'out_of_range'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN reals[:11] END AS features,
       CASE WHEN status = 'ok' THEN reals[12] END AS label
FROM line_pieces
WHERE file_kind = 'encoded_feature'
