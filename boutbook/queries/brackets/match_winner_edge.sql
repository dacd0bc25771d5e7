SELECT m.match_id, round, participant_id AS winner_id, next_match_id
FROM staged_matches m LEFT JOIN staged_results r ON r.match_id = m.match_id AND is_winner
