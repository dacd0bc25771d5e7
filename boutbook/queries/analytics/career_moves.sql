WITH seasons AS (
    SELECT wrestler_id, year, school, weight
    FROM sides WHERE wrestler_id IS NOT NULL AND school || weight || year IS NOT NULL
    GROUP BY wrestler_id, year, school, weight
    QUALIFY rank() OVER (PARTITION BY wrestler_id, year ORDER BY count(*) DESC, school, weight) = 1
),
paired AS (
    SELECT *, lag(year) OVER career AS previous_year, lag(school) OVER career AS previous_school,
        lag(weight) OVER career AS previous_weight
    FROM seasons WINDOW career AS (PARTITION BY wrestler_id ORDER BY year)
)
SELECT *, CASE WHEN weight = previous_weight THEN 'school' WHEN school = previous_school
    THEN 'weight' ELSE 'both' END AS move
FROM paired WHERE school <> previous_school OR weight <> previous_weight
