WITH sizes AS (
    SELECT country, year, max(pop) AS pop
    FROM country_stats
    WHERE country IS NOT NULL AND year IS NOT NULL AND pop > 0
    GROUP BY ALL
),
gaps AS (
    SELECT own.country, own.year, own.pop, min(abs(own.pop - other.pop)) AS gap
    FROM sizes AS own
    LEFT JOIN sizes AS other ON other.year = own.year AND other.country <> own.country
    GROUP BY ALL
)
SELECT own.country, own.year, own.pop, min(peer.country) AS peer_country,
    arg_min(peer.pop, peer.country) AS peer_pop, own.pop - peer_pop AS pop_diff
FROM (SELECT *, unnest([pop::HUGEINT - gap, pop::HUGEINT + gap]) AS sought FROM gaps) AS own
LEFT JOIN sizes AS peer ON peer.year = own.year AND peer.pop = own.sought AND peer.country <> own.country
GROUP BY own.country, own.year, own.pop
