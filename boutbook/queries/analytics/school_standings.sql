WITH matches AS (SELECT DISTINCT * FROM normalized LEFT JOIN round_orders USING (round)),
both_sides AS (
    SELECT *, true AS won, w_school AS school, [w_first, w_last, wt] AS entrant FROM matches
    UNION ALL
    SELECT *, false, l_school, [l_first, l_last, wt] FROM matches
)
SELECT sex, div, year, school, count(DISTINCT entrant) AS entrants, count(*) FILTER (won) AS wins,
    count(*) FILTER (NOT won) AS losses, count(*) FILTER (won AND type = 'fall') AS falls,
    count(*) FILTER (won AND winner_place = 1) AS titles,
    rank() OVER (PARTITION BY sex, div, year ORDER BY titles DESC, wins DESC)::INT AS standing
FROM both_sides WHERE school IS NOT NULL GROUP BY sex, div, year, school
