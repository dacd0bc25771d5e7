SELECT grouping(year) = 1 AS is_total, year, count(*) // 2 AS match_rows,
    count(DISTINCT variant) FILTER (side = 'w') AS winner_variants,
    count(DISTINCT variant) FILTER (side = 'l') AS loser_variants,
    winner_variants + loser_variants AS stacked_rows,
    count(DISTINCT variant) AS observed,
    count(DISTINCT (name, school, weight, year)) AS by_key
FROM (SELECT *, (name, school, weight, year, seed, wrestler_id) AS variant FROM sides)
GROUP BY ROLLUP (year)
