WITH cells AS (
    SELECT match_id, name, side, field, number,
        dense_rank() OVER (ORDER BY sex, div, year, weight, name, school, field) AS entry
    FROM sides UNPIVOT INCLUDE NULLS (number FOR field IN (seed, wrestler_id))
    WHERE name IS NOT NULL
),
usual AS (
    SELECT entry, number AS value, count(*) AS support FROM cells GROUP BY entry, number
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY entry)
)
SELECT DISTINCT match_id, name, side || '_' || field AS column_name, number AS old_value, value,
    support
FROM cells JOIN usual USING (entry)
WHERE number IS DISTINCT FROM value AND match_id IS NOT NULL
