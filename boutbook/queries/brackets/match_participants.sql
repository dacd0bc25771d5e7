SELECT match_id, participant_id, is_winner, year, weight_class, seed, result_text
FROM staged_results JOIN staged_participants USING (participant_id)
