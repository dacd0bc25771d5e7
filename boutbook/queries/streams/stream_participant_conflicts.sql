SELECT name, school, weight, year,
    count(DISTINCT [seed, wrestler_id]) FILTER (received_at IS NULL) AS sheet_variants,
    count(DISTINCT [seed, wrestler_id]) AS variants
FROM (SELECT * FROM sides UNION ALL BY NAME SELECT * FROM update_sides)
GROUP BY name, school, weight, year HAVING variants > greatest(1, sheet_variants)
