-- The sellers by id, twenty to a page.
SELECT id, earlier // 20 + 1 AS page, (earlier % 20 + 1)::INT AS pos,
       name, remark_score, disabled_flag, total, (total + 19) // 20 AS pages
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS earlier, count(*) OVER () AS total FROM sellers)
