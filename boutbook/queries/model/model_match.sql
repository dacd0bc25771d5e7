SELECT m.match_id AS source_match_id, sex, div, year, round, round_order,
    row_number() OVER (PARTITION BY sex, div, year ORDER BY weight, round_order, m.match_id)::INT
        AS bracket_order,
    (['match', m.match_id::VARCHAR]).as_uuid() AS match_id,
    (['tournament', sex, div, year::VARCHAR]).as_uuid() AS tournament_id
FROM sound_matches m
