-- Every distinct change, decoded and routed.
WITH changes AS (
    SELECT DISTINCT * FROM row_changes
), images AS (
    SELECT seq, false AS is_after, before_columns AS cells FROM changes
    UNION ALL
    SELECT seq, true, after_columns FROM changes
), counting AS (
    SELECT seq, is_after, cell
    FROM (SELECT seq, is_after, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM images)
    WHERE cell.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, is_after, cell.name ORDER BY place DESC) = 1
), named AS (
    SELECT c.*, CASE WHEN regexp_full_match(cell.value, '[+-]?[0-9]+') THEN try_cast(cell.value AS BIGINT) END AS id
    FROM changes c
    LEFT JOIN counting i ON i.seq = c.seq AND cell.name = 'id' AND is_after = (event_type <> 'DELETE')
), decided AS (
    SELECT *,
           CASE WHEN db_name <> 'catalog' OR table_name NOT IN ('shop', 'seller', 'category')
                     OR event_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'ignored'
                WHEN id IS NULL THEN 'bad_id'
                ELSE 'routed' END AS status
    FROM named
)
SELECT seq, table_name, event_type, status,
       CASE WHEN status = 'routed' THEN id END AS row_id,
       CASE WHEN status = 'routed' THEN coalesce(sorted, []) END AS cells
FROM decided
LEFT JOIN (SELECT seq, list(cell ORDER BY cell.name) AS sorted FROM counting WHERE is_after GROUP BY seq) USING (seq)
