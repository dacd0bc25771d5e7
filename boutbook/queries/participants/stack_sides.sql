SELECT DISTINCT name, school, weight, year, seed, wrestler_id FROM sides WHERE side = 'w'
UNION ALL
SELECT DISTINCT name, school, weight, year, seed, wrestler_id FROM sides WHERE side = 'l'
