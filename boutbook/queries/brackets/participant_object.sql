SELECT match_id, slot AS participant FROM slots
