SELECT match_id, nullif(COLUMNS('^(sex|div)$'), ''), year, COLUMNS('wrestler_id$').unless_nan(),
    nullif(COLUMNS('_(first|last|school)$|^(wt|round|type)$'), ''),
    COLUMNS('_score$|^(min|sec)$').unless_nan(), nullif(ot, '') AS ot,
    COLUMNS('_seed$').unless_nan(), nullif(COLUMNS('notes$'), ''), mat,
    nullif(source_ref, '') AS source_ref
FROM raw_matches
