SELECT cleaned.* REPLACE (
    coalesce(w.canonical, w_school) AS w_school, coalesce(l.canonical, l_school) AS l_school
)
FROM cleaned
LEFT JOIN spelling_map w ON w.spelling = w_school
LEFT JOIN spelling_map l ON l.spelling = l_school
