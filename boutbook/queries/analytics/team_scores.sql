SELECT sex, div, year, school,
    coalesce(sum([16, 12, 10, 9, 7, 6, 4, 3][if(is_winner, winner_place, loser_place)]), 0)::DOUBLE
        AS place_points,
    sum(CASE
        WHEN NOT is_winner OR winner_place IS NOT NULL THEN 0
        WHEN bracket_side = 'championship' THEN 1
        WHEN bracket_side = 'consolation' THEN 0.5
        ELSE 0
    END)::DOUBLE AS advancement_points,
    sum(CASE
        WHEN NOT is_winner THEN 0
        WHEN type IN ('fall', 'for', 'def', 'dq') THEN 2
        WHEN type = 'tech' THEN 1.5
        WHEN type = 'maj' THEN 1
        ELSE 0
    END)::DOUBLE AS bonus_points,
    place_points + advancement_points + bonus_points AS team_score
FROM sound_sides LEFT JOIN round_orders USING (round)
WHERE school <> '' GROUP BY sex, div, year, school
