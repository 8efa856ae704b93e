-- The form posts with their text trimmed and blank text as null.
SELECT post_id, submitted_at, form, gender, sort_weight,
       nullif(regexp_replace(
           COLUMNS('^(telphone|nick_name|name|icon_url)$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
           AS "\0",
       CASE WHEN regexp_matches(password, '[^\x00-\x20]') THEN to_base64(unhex(md5(password))) END AS digest
FROM form_posts
