SELECT sex, div, year, weight, seed, count(DISTINCT [name, school]) AS holders,
    count(DISTINCT match_id) AS match_ids
FROM sides WHERE seed >= 1 AND sex || div || year || weight || name IS NOT NULL
GROUP BY sex, div, year, weight, seed HAVING holders > 1
