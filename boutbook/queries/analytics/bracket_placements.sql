WITH placed AS (
    SELECT sex, div, year, weight, name, school,
        min(if(side = 'w', winner_place, loser_place)) AS place,
        min(seed) FILTER (seed >= 1) AS seed
    FROM sides LEFT JOIN round_orders USING (round)
    WHERE name IS NOT NULL GROUP BY sex, div, year, weight, name, school
)
SELECT *, seed - place AS places_gained,
    count(*) OVER (PARTITION BY sex, div, year, weight, place) > 1 AS disputed
FROM placed WHERE place IS NOT NULL
