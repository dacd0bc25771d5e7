SELECT match_id, sex, div, year, COLUMNS('wrestler_id$').unless_nan(),
    COLUMNS('_(first|last|school)$'), wt, round, type,
    COLUMNS('_score$|^(min|sec)$').unless_nan(), ot, COLUMNS('_seed$').unless_nan(),
    type_notes, notes, NULL::BIGINT AS update_id
FROM raw_matches ANTI JOIN updates USING (match_id)
UNION ALL BY NAME
SELECT * EXCLUDE (entered_at, received_at, deleted) FROM deciding_updates WHERE NOT deleted
