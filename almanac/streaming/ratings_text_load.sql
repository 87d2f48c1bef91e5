WITH split AS (
    SELECT file_name,
        [
            regexp_replace(field, '(?s)\A"(.*)"\z', '\1')
            FOR field IN string_split(regexp_replace(raw_line, '\r\z', ''), ';')
        ] AS fields
    FROM rating_lines
),
checked AS (
    SELECT *,
        CASE
            WHEN fields IS NULL OR len(fields) <> 3 THEN 'bad_shape'
            WHEN fields = ['User-ID', 'ISBN', 'Book-Rating'] THEN 'header'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_user'
            WHEN fields[2] = '' THEN 'bad_isbn'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{0,2}') OR TRY_CAST(fields[3] AS INT) > 10 THEN 'bad_rating'
            ELSE 'ok'
        END AS outcome
    FROM split
)
SELECT file_name, outcome, if(outcome = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS user_id,
    if(outcome = 'ok', fields[2], NULL) AS isbn,
    if(outcome = 'ok', TRY_CAST(fields[3] AS INT), NULL) AS book_rating
FROM checked
