WITH RECURSIVE alumni AS (
    SELECT DISTINCT person_id, nullif(first_name.cleaned(), '') AS first,
        nullif(last_name.cleaned(), '') AS last, school_id
    FROM staged_persons JOIN staged_roles USING (person_id) JOIN staged_participants USING (role_id)
),
links AS (
    SELECT a.person_id AS a, b.person_id AS b
    FROM alumni a JOIN alumni b USING (first, last, school_id)
),
reach AS (
    SELECT person_id, person_id AS other FROM staged_persons
    UNION
    SELECT person_id, b FROM reach JOIN links ON a = other
),
held AS (SELECT person_id, count(*) AS roles FROM staged_roles GROUP BY person_id)
SELECT person_id, min(other) AS survivor_id, count(*) AS group_size,
    if(survivor_id = person_id, 0, roles) AS roles_moved
FROM reach LEFT JOIN held USING (person_id) GROUP BY person_id, roles
