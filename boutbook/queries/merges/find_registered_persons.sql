WITH sheet AS (FROM raw_matches UNION ALL BY NAME FROM sheet_supplement),
wrestlers AS (
    SELECT DISTINCT (f).cleaned() AS first, (l).cleaned() AS last, (s).cleaned() AS school,
        (wt).cleaned() AS weight, year
    FROM (
        SELECT unnest([w_first, l_first]) AS f, unnest([w_last, l_last]) AS l,
            unnest([w_school, l_school]) AS s, wt, year
        FROM sheet
    )
),
registered AS (
    SELECT person_id, (first_name).cleaned() AS first, (last_name).cleaned() AS last,
        (name).cleaned() AS school, year
    FROM app_person JOIN app_role USING (person_id) JOIN app_participant USING (role_id)
    JOIN app_school USING (school_id)
    WHERE first <> '' AND last <> ''
),
fits AS (
    SELECT w.*, person_id, CASE
        WHEN w.first = r.first AND w.last = r.last THEN 'exact'
        WHEN w.last = r.last AND (w.first ^@ r.first OR r.first ^@ w.first) THEN 'near'
        WHEN (w.first = r.first OR w.last = r.last) AND len(list_filter(
            range(length(a) + 1),
            lambda i: a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
        )) > 0 THEN 'near'
        ELSE 'none' END AS fit
    FROM wrestlers w
    LEFT JOIN registered r ON w.school = r.school AND abs(w.year::BIGINT - r.year) <= 1,
    LATERAL (SELECT w.first || w.last AS a, r.first || r.last AS b)
    WHERE '' NOT IN (w.first, w.last, w.school, w.weight) AND w.year IS NOT NULL
)
SELECT first, last, school, weight, year, fit,
    if(fit = 'none', 0, count(DISTINCT person_id)) AS candidates,
    if(candidates = 1, min(person_id), NULL) AS person_id
FROM fits
GROUP BY first, last, school, weight, year, fit
QUALIFY fit = min(fit) OVER (PARTITION BY first, last, school, weight, year)
