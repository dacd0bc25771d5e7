SELECT match_id, participant_id, result_text FROM staged_results
