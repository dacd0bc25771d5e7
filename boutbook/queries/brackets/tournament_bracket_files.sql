SELECT tournament_id,
    row_number() OVER (
        PARTITION BY tournament_id ORDER BY bracket_order, match_id, next_match_id
    )::INT AS position,
    name AS tournament_name, year, match_id, next_match_id, participant_count
FROM match_documents LEFT JOIN staged_tournaments USING (tournament_id)
