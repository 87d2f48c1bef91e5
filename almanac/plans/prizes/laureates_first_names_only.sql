SELECT category, overall_motivation, year,
    [CASE WHEN entry IS NOT NULL THEN {'firstname': entry.firstname} END FOR entry IN laureates] AS laureates
FROM prizes
