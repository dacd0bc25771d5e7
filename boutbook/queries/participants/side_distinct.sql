SELECT DISTINCT side, name, school, weight, year, seed, wrestler_id FROM sides
