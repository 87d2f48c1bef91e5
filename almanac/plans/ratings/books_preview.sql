SELECT *
FROM books
ORDER BY ALL NULLS FIRST
LIMIT 20
