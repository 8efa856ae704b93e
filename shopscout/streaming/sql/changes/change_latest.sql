-- The latest routed change of each catalogue row.
-- uses: change_feed_parse
SELECT table_name, row_id, seq, event_type, executed_at, count(*) OVER (PARTITION BY table_name, row_id) AS changes
FROM change_feed_parse
JOIN (SELECT DISTINCT seq, executed_at FROM row_changes) USING (seq)
WHERE status = 'routed'
QUALIFY seq = max(seq) OVER (PARTITION BY table_name, row_id)
