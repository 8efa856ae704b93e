-- Each word with every other word that shares a synonym group with it.
SELECT DISTINCT a.word, b.word AS synonym
FROM lexicon a
JOIN lexicon b ON a.synonym_group = b.synonym_group AND a.word <> b.word
