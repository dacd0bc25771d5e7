SELECT * EXCLUDE (participant_id) FROM variants
