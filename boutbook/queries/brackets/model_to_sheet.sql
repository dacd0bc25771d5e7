WITH lone_sides AS (
    SELECT * FROM staged_results
    LEFT JOIN staged_participants USING (participant_id)
    LEFT JOIN staged_roles USING (role_id)
    LEFT JOIN staged_persons USING (person_id)
    LEFT JOIN staged_schools USING (school_id)
    QUALIFY count(*) OVER (PARTITION BY match_id, is_winner) = 1
)
SELECT m.match_id, t.name AS tournament_name, t.year, w.weight_class, round,
    w.first_name AS w_first, w.last_name AS w_last, w.name AS w_school, w.seed AS w_seed,
    w.score AS w_score,
    l.first_name AS l_first, l.last_name AS l_last, l.name AS l_school, l.seed AS l_seed,
    l.score AS l_score, w.result_type, w.fall_time
FROM staged_matches m
JOIN lone_sides w ON w.match_id = m.match_id AND w.is_winner
JOIN lone_sides l ON l.match_id = m.match_id AND NOT l.is_winner
LEFT JOIN staged_tournaments t USING (tournament_id)
