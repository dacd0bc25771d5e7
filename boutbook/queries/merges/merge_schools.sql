WITH used AS (SELECT school, count(*) AS n FROM sides WHERE school IS NOT NULL GROUP BY school),
stored AS (
    SELECT *, name.cleaned() AS school,
        school_id = min(school_id) OVER (PARTITION BY name.cleaned()) AS is_first
    FROM staged_schools
)
SELECT school_id AS existing_id, name, location, if(n IS NULL, 'kept', 'matched') AS action,
    coalesce(n, 0) AS appearances, school_id
FROM stored LEFT JOIN used ON used.school = stored.school AND is_first
UNION ALL
SELECT NULL, school, NULL, 'inserted', n, (['school', school]).as_uuid()
FROM used ANTI JOIN stored USING (school)
