WITH compared AS (
    SELECT seq, rule_name, c.match_id, column_name, fault, count(s.match_id) AS rows_matched,
        count(s.match_id) FILTER (CASE column_name
            WHEN 'w_first' THEN w_first IS DISTINCT FROM value
            WHEN 'w_last' THEN w_last IS DISTINCT FROM value
            WHEN 'w_school' THEN w_school IS DISTINCT FROM value
            WHEN 'w_seed' THEN w_seed IS DISTINCT FROM try_cast(value AS DOUBLE)
            WHEN 'w_wrestler_id' THEN w_wrestler_id IS DISTINCT FROM try_cast(value AS DOUBLE)
            WHEN 'l_first' THEN l_first IS DISTINCT FROM value
            WHEN 'l_last' THEN l_last IS DISTINCT FROM value
            WHEN 'l_school' THEN l_school IS DISTINCT FROM value
            WHEN 'l_seed' THEN l_seed IS DISTINCT FROM try_cast(value AS DOUBLE)
            WHEN 'l_wrestler_id' THEN l_wrestler_id IS DISTINCT FROM try_cast(value AS DOUBLE)
        END) AS differing
    FROM graded_corrections c LEFT JOIN cleaned s ON s.match_id = c.match_id
    GROUP BY ALL
)
SELECT seq, rule_name, match_id, column_name,
    coalesce(fault, CASE
        WHEN rows_matched = 0 THEN 'no_match'
        WHEN seq NOT IN (SELECT seq FROM last_corrections) THEN 'superseded'
        WHEN differing = 0 THEN 'unchanged'
        ELSE 'applied'
    END) AS status,
    rows_matched, if(seq IN (SELECT seq FROM last_corrections), differing, 0) AS rows_changed
FROM compared
