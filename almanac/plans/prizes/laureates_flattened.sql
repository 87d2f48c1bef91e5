SELECT category, year, (subscript - 1)::INT AS list_position, entry.id AS laureate_id, entry.firstname,
    entry.surname, entry.motivation, entry.share AS prize_share
FROM (SELECT category, year, generate_subscripts(laureates, 1) AS subscript, unnest(laureates) AS entry FROM prizes)
