-- The fields of every training line, and each as an integer and as a decimal number where it is one.
SELECT line_id, file_kind, pieces,
       [CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS BIGINT) END FOR piece IN pieces]
           AS integers,
       [CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN coalesce(try_cast(piece AS DOUBLE), 'infinity') END FOR piece IN pieces] AS reals
FROM (SELECT *, regexp_extract_all(replace(coalesce(line, ''), '"', ''), '[^,]+') AS pieces FROM training_lines)
