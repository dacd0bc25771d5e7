WITH only_ids AS (
    SELECT (name, school, weight, year) AS participant, min(wrestler_id) AS id
    FROM sides WHERE name IS NOT NULL
    GROUP BY participant HAVING count(DISTINCT wrestler_id) = 1
)
SELECT match_id, w_name, l_name, w_wrestler_id, l_wrestler_id,
    coalesce(w_wrestler_id, w.id) AS w_wrestler_id_filled,
    coalesce(l_wrestler_id, l.id) AS l_wrestler_id_filled
FROM named
LEFT JOIN only_ids w ON w.participant IS NOT DISTINCT FROM (w_name, w_school, weight, year)
LEFT JOIN only_ids l ON l.participant IS NOT DISTINCT FROM (l_name, l_school, weight, year)
