WITH totals AS (
    SELECT CASE grouping(year, wt) WHEN 0 THEN 'year_weight' WHEN 1 THEN 'year' ELSE 'all' END
            AS level,
        year, wt AS weight, upper(type) AS result_type, count(*) AS match_count,
        avg(w_score - l_score) AS mean_margin
    FROM (SELECT DISTINCT * FROM normalized)
    GROUP BY upper(type), ROLLUP (year, wt)
)
SELECT level, year, weight, result_type, match_count,
    match_count / sum(match_count) OVER (PARTITION BY level, year, weight) AS share, mean_margin
FROM totals
