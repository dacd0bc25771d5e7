SELECT school,
    row_number() OVER (PARTITION BY school ORDER BY fall_seconds, match_id, year, name)::INT
        AS position,
    match_id, year, name, fall_seconds
FROM (
    SELECT DISTINCT w_school AS school, match_id, year, w_name AS name,
        (60 * min + sec)::INT AS fall_seconds
    FROM named
    WHERE type = 'fall' AND match_id IS NOT NULL AND w_school IS NOT NULL
        AND min IN range(60) AND sec IN range(60) AND min + sec > 0
)
QUALIFY position <= 10
