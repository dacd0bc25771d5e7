WITH outcomes AS (
    SELECT *, row_number() OVER (PARTITION BY wrestler_id ORDER BY year, match_id, side) AS n
    FROM (SELECT DISTINCT wrestler_id, year, match_id, side FROM sides)
    WHERE wrestler_id IS NOT NULL AND year IS NOT NULL AND match_id IS NOT NULL
),
wins AS (
    SELECT *, n - row_number() OVER (PARTITION BY wrestler_id ORDER BY n) AS streak
    FROM outcomes WHERE side = 'w'
),
longest AS (
    SELECT wrestler_id, count(*) AS length, arg_min(match_id, n) AS start_match_id,
        arg_max(match_id, n) AS end_match_id
    FROM wins GROUP BY wrestler_id, streak
    QUALIFY row_number() OVER (PARTITION BY wrestler_id ORDER BY count(*) DESC, streak) = 1
)
SELECT wrestler_id, count(*) AS bouts, coalesce(length, 0) AS longest_streak, start_match_id,
    end_match_id, count(*) - coalesce(max(n) FILTER (side = 'l'), 0) AS current_streak
FROM outcomes LEFT JOIN longest USING (wrestler_id)
GROUP BY wrestler_id, length, start_match_id, end_match_id
