SELECT sex, div, year, concat_ws(' ', sex, div) AS name, count(*) AS match_rows,
    NULL::VARCHAR AS location, (['tournament', sex, div, year::VARCHAR]).as_uuid() AS tournament_id
FROM cleaned GROUP BY sex, div, year
