SELECT name, school, weight, year,
    count(*) FILTER (NOT fixed) AS appearances_before, count(*) FILTER (fixed) AS appearances_after,
    count(DISTINCT [seed, wrestler_id]) FILTER (NOT fixed) AS variants_before,
    count(DISTINCT [seed, wrestler_id]) FILTER (fixed) AS variants_after,
    CASE WHEN bool_and(fixed) THEN 'added' WHEN bool_or(fixed) THEN 'changed' ELSE 'removed' END
        AS change
FROM (
    SELECT name, school, weight, year, seed, wrestler_id, false AS fixed FROM sides
    UNION ALL
    SELECT *, true FROM corrected_sides
)
GROUP BY name, school, weight, year
HAVING appearances_before <> appearances_after OR variants_before <> variants_after
