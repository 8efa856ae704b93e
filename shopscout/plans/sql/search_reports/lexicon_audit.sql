-- The problems and the use of every listed word.
-- uses: fine_tokens, answerable_searches
WITH held AS (
    SELECT DISTINCT text, token FROM fine_tokens
)
SELECT word,
       concat_ws(',',
           CASE WHEN NOT regexp_full_match(word, '[a-z0-9]+|[\x{4e00}-\x{9fff}]+') THEN 'never_a_token' END,
           CASE WHEN count(DISTINCT category_id) > 1 THEN 'several_categories' END,
           CASE WHEN bool_or(category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories))
                THEN 'unknown_category' END,
           CASE WHEN count(DISTINCT synonym_group) > 1 THEN 'several_synonym_groups' END) AS problems,
       (SELECT count(*) FROM held JOIN shops ON name = text WHERE token = word) AS names,
       (SELECT count(*) FROM held JOIN answerable_searches ON keyword = text WHERE token = word) AS requests
FROM lexicon
GROUP BY word
