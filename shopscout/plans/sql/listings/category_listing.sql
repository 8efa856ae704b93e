-- The categories in menu order.
SELECT id, pos, ((pos + 19) // 20)::INT AS page, name, icon_url, sort_weight
FROM (SELECT *, row_number() OVER (ORDER BY sort_weight DESC, id)::INT AS pos FROM categories)
