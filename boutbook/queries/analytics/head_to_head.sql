SELECT least(w, l) AS wrestler_a, greatest(w, l) AS wrestler_b, count(*) AS meetings,
    count(*) FILTER (w < l) AS a_wins, count(*) FILTER (w > l) AS b_wins, min(year) AS first_year,
    max(year) AS last_year, first(w ORDER BY year DESC, match_id DESC, w) AS last_winner
FROM (SELECT DISTINCT match_id, year, w_wrestler_id AS w, l_wrestler_id AS l FROM normalized)
WHERE w <> l AND match_id IS NOT NULL AND year IS NOT NULL
GROUP BY wrestler_a, wrestler_b
