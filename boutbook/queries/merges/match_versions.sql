WITH history AS (
    SELECT *, (row_number() OVER by_time)::INT AS version,
        lead(entered_at) OVER by_time AS valid_to,
        coalesce(
            NOT lag(deleted) OVER by_time,
            EXISTS (SELECT 1 FROM raw_matches r WHERE r.match_id = u.match_id)
        ) AS existed
    FROM updates u
    WINDOW by_time AS (PARTITION BY match_id ORDER BY entered_at, update_id)
)
SELECT update_id, match_id, version, entered_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current,
    CASE WHEN deleted AND existed THEN 'delete' WHEN deleted THEN 'noop'
        WHEN existed THEN 'update' ELSE 'insert' END AS action,
    w_score, l_score
FROM history
