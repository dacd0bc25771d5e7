WITH records AS (
    SELECT 'convert_to_csv' AS stage, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM (
        SELECT COLUMNS('_(wrestler_id|score|seed)$|^(min|sec)$').unless_nan(),
            * EXCLUDE (w_wrestler_id, l_wrestler_id, w_score, l_score, w_seed, l_seed, min, sec)
        FROM raw_matches
    )
    UNION ALL SELECT 'prep', [UNPACK(COLUMNS(*)::VARCHAR)] FROM normalized
    UNION ALL SELECT 'drop_cols', [UNPACK(COLUMNS(*)::VARCHAR)] FROM cleaned
    UNION ALL SELECT 'manual_edits', [UNPACK(COLUMNS(*)::VARCHAR)] FROM patched
    UNION ALL SELECT 'create_name', [UNPACK(COLUMNS(*)::VARCHAR)] FROM corrected
    UNION ALL SELECT 'create_participant_id', [UNPACK(COLUMNS(*)::VARCHAR)] FROM linked
    UNION ALL SELECT 'participant_id_df', [UNPACK(COLUMNS(*)::VARCHAR)] FROM corrected_variants
),
layouts AS (
    SELECT 'match_id,sex,div,year,w_wrestler_id,l_wrestler_id,w_first,w_last,w_school,l_first,'
            || 'l_last,l_school,wt,round,type,w_score,l_score,min,sec,ot,w_seed,l_seed,type_notes,'
            || 'notes,mat,source_ref' AS raw,
        replace(replace(raw, 'wt,', ''), 'mat,source_ref', 'weight') AS kept
),
headers AS (
    SELECT unnest(['convert_to_csv', 'prep']) AS stage, raw AS header FROM layouts
    UNION ALL SELECT unnest(['drop_cols', 'manual_edits']), kept FROM layouts
    UNION ALL SELECT 'create_name', kept || ',w_name,l_name' FROM layouts
    UNION ALL
    SELECT 'create_participant_id', kept || ',w_name,l_name,w_participant_id,l_participant_id'
    FROM layouts
    UNION ALL SELECT 'participant_id_df', 'name,school,weight,year,seed,wrestler_id,participant_id'
)
SELECT stage, header, count(cells) AS row_count,
    coalesce(sum(len([1 FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT AS empty_cells
FROM headers LEFT JOIN records USING (stage)
GROUP BY stage, header
