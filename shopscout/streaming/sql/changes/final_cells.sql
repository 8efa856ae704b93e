-- The cells of each row that its latest change leaves standing, read as text, number and time.
-- uses: change_feed_parse, change_latest
WITH cells AS (
    SELECT l.table_name, l.row_id, unnest(cells, recursive := true)
    FROM change_latest l
    JOIN change_feed_parse USING (seq)
    WHERE l.event_type <> 'DELETE'
)
SELECT table_name, row_id AS id, name AS cell, value AS text,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(value AS DECIMAL(38, 6)) END AS number,
       length(rtrim(split_part(value, '.', 2), '0')) AS decimals,
       CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-9]{2}){2}(\.[0-9]{1,6})?')
                 AND value NOT LIKE '0000%' THEN try_cast(value AS TIMESTAMP) END AS time
FROM cells
