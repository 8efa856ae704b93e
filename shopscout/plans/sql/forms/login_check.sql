-- The outcome of every sign-in attempt.
WITH attempts AS (
    SELECT *, coalesce(regexp_matches(telphone, '[^\x00-\x20]') AND regexp_matches(password, '[^\x00-\x20]'), false)
           AS complete
    FROM form_posts WHERE form = 'login'
)
SELECT post_id, CASE WHEN NOT complete THEN 'invalid' WHEN id IS NULL THEN 'failed' ELSE 'ok' END AS status,
       id AS user_id, m.nick_name
FROM attempts a
LEFT JOIN members m ON complete AND m.telphone = a.telphone AND m.password = to_base64(unhex(md5(a.password)))
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY id) = 1
