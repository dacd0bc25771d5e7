SELECT * FROM (
    SELECT DISTINCT r.match_id, r.participant_id, r.next_match_id, CASE
        WHEN there.match_id IS NULL THEN 'missing_match'
        WHEN there.match_id = here.match_id THEN 'self'
        WHEN there.tournament_id <> here.tournament_id THEN 'other_tournament'
        WHEN NOT there.round_order > here.round_order THEN 'not_later'
        WHEN r.participant_id IS NOT NULL AND onward.match_id IS NULL THEN 'participant_absent'
    END AS problem
    FROM staged_results r
    JOIN staged_matches here ON here.match_id = r.match_id
    LEFT JOIN staged_matches there ON there.match_id = r.next_match_id
    LEFT JOIN staged_results onward
        ON onward.match_id = r.next_match_id AND onward.participant_id = r.participant_id
    WHERE r.next_match_id IS NOT NULL
)
WHERE problem IS NOT NULL
