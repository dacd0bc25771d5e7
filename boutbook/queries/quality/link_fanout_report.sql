WITH counted AS (
    SELECT (name, school, weight, year) AS participant, count(*) AS n
    FROM corrected_variants GROUP BY participant
)
SELECT match_id, w_name, l_name, w.n AS w_variants, l.n AS l_variants, w.n * l.n AS linked_rows
FROM corrected
JOIN counted w ON w.participant IS NOT DISTINCT FROM (w_name, w_school, weight, year)
JOIN counted l ON l.participant IS NOT DISTINCT FROM (l_name, l_school, weight, year)
WHERE linked_rows > 1
