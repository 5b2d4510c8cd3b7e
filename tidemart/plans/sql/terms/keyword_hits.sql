-- Dated lines whose title holds every token of the default keyword.
SELECT * FROM (SELECT *, ['zuvano', '手', '机'] AS terms FROM sold_lines)
WHERE create_date IS NOT NULL AND list_has_all(tokens, terms)
