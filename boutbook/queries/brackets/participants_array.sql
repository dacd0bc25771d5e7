SELECT match_id, participants FROM staged_matches LEFT JOIN slot_lists USING (match_id)
