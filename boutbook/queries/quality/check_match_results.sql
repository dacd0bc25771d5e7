SELECT m.match_id, count(r.match_id) AS result_rows, count(DISTINCT participant_id) AS participants,
    count(*) FILTER (is_winner) AS winners,
    CASE
        WHEN result_rows = 0 THEN 'no_results'
        WHEN winners = 0 THEN 'no_winner'
        WHEN winners > 1 THEN 'many_winners'
        WHEN result_rows <> 2 OR participants <> 2 THEN 'not_two_sides'
    END AS problem
FROM staged_matches m LEFT JOIN staged_results r ON r.match_id = m.match_id
GROUP BY m.match_id HAVING problem IS NOT NULL
