SELECT match_id, sex, div, year, COLUMNS('wrestler_id$').unless_nan(),
    COLUMNS('_(first|last|school)$'), round, type, COLUMNS('_score$|^(min|sec)$').unless_nan(),
    ot, COLUMNS('_seed$').unless_nan(), type_notes, notes, wt AS weight
FROM raw_matches
