WITH sizes AS (
    SELECT match_id, count(*) AS row_count, count(DISTINCT c) AS versions
    FROM cleaned c WHERE match_id IS NOT NULL GROUP BY match_id
),
earlier AS (
    SELECT a.match_id, min(b.match_id) AS same_bout_as
    FROM cleaned a JOIN cleaned b USING (
        sex, div, year, weight, round, w_first, w_last, w_school, l_first, l_last, l_school
    )
    WHERE b.match_id < a.match_id GROUP BY a.match_id
)
SELECT * FROM sizes LEFT JOIN earlier USING (match_id)
WHERE row_count > 1 OR same_bout_as IS NOT NULL
