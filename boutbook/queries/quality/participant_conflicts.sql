SELECT name, school, weight, year, count(DISTINCT [seed, wrestler_id]) AS variants,
    count(DISTINCT [seed]) AS seed_values, count(DISTINCT [wrestler_id]) AS id_values,
    min(match_id) AS first_match_id
FROM sides GROUP BY name, school, weight, year HAVING variants > 1
