SELECT s.match_id AS source_match_id, is_winner, name, school, score.as_int() AS score,
    upper(type) AS result_type,
    if(type = 'fall' AND min IN range(60) AND sec IN range(60), 60 * min + sec, NULL)::INT
        AS fall_seconds,
    (['match', s.match_id::VARCHAR]).as_uuid() AS match_id,
    (['participant', name, school, weight, year::VARCHAR]).as_uuid() AS participant_id
FROM sound_sides s
