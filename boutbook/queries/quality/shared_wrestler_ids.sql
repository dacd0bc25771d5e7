SELECT wrestler_id, match_id, side, name, school, year,
    count(DISTINCT name) OVER (PARTITION BY wrestler_id) AS name_count
FROM sides WHERE wrestler_id IS NOT NULL
QUALIFY name_count > 1
