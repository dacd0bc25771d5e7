WITH counted AS (SELECT * FROM sides WHERE wrestler_id IS NOT NULL AND name IS NOT NULL),
usual AS (
    SELECT wrestler_id, first, last, count(*) AS support
    FROM counted GROUP BY wrestler_id, first, last
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY wrestler_id)
)
SELECT match_id, side || '_first' AS column_name, wrestler_id, c.first AS old_value,
    u.first AS value, support
FROM counted c JOIN usual u USING (wrestler_id, last)
WHERE c.first <> u.first AND match_id IS NOT NULL
UNION
SELECT match_id, side || '_last', wrestler_id, c.last, u.last, support
FROM counted c JOIN usual u USING (wrestler_id, first)
WHERE c.last <> u.last AND match_id IS NOT NULL
