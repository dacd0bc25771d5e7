-- Every row of the corrected sheet's model, as its identity and all else that a refresh compares.
WITH enrolled AS (
    SELECT name, school, weight, year, min(seed.as_int()) AS seed,
        coalesce((min(wrestler_id) + 0)::VARCHAR, to_json([name, school])::VARCHAR) AS person
    FROM corrected_sides GROUP BY name, school, weight, year
),
bouts AS (FROM corrected_matches LEFT JOIN round_orders USING (round)),
outcomes AS (
    SELECT *, true AS won, w_name AS name, w_school AS school, w_score AS score FROM bouts
    UNION ALL
    SELECT *, false, l_name, l_school, l_score FROM bouts WHERE two_sided
)
SELECT DISTINCT unnest(['person', 'role']) AS table_name, person AS identity, '' AS content
FROM enrolled
UNION SELECT 'school', school, '' FROM enrolled WHERE school IS NOT NULL
UNION SELECT 'tournament', json_array(sex, div, year)::VARCHAR, '' FROM corrected
UNION
SELECT 'participant', json_array(name, school, weight, year)::VARCHAR,
    json_array(person, seed)::VARCHAR
FROM enrolled
UNION
SELECT 'match', match_id::VARCHAR, json_array(sex, div, year, round,
    row_number() OVER (PARTITION BY sex, div, year ORDER BY weight, round_order, match_id))::VARCHAR
FROM bouts
UNION
SELECT 'participant_match', json_array(match_id, name, school, weight, year)::VARCHAR, json_array(
    won, score.as_int(), upper(type),
    if(type = 'fall' AND min IN range(60) AND sec IN range(60), 60 * min + sec, NULL)::INT,
    lead(match_id) OVER (
        PARTITION BY sex, div, year, weight, name, school ORDER BY round_order, match_id
    ))::VARCHAR
FROM outcomes
