WITH counts AS (
    SELECT 'country_stats' AS table_name, count(*) AS n_rows FROM country_stats
    UNION ALL SELECT 'prizes', count(*) FROM prizes
    UNION ALL SELECT 'book_ratings', count(*) FROM book_ratings
    UNION ALL SELECT 'books', count(*) FROM books
    UNION ALL SELECT 'book_users', count(*) FROM book_users
)
SELECT table_name, n_rows, list(column_name ORDER BY ordinal_position) AS column_names
FROM counts
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
