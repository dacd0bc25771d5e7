SELECT person_id, first_name, last_name, count(DISTINCT participant_id) AS entries,
    count(DISTINCT school_id) AS schools, min(year) AS first_year, max(year) AS last_year,
    count(*) FILTER (is_winner) AS wins, count(*) FILTER (NOT is_winner) AS losses,
    count(*) FILTER (is_winner AND result_type = 'FALL') AS falls,
    min(fall_time) FILTER (is_winner AND result_type = 'FALL') AS fastest_fall,
    wins / nullif(wins + losses, 0) AS win_rate,
    coalesce(bool_or(role_type = 'coach'), false) AS is_coach
FROM staged_persons
LEFT JOIN staged_roles USING (person_id)
LEFT JOIN staged_participants USING (role_id)
LEFT JOIN staged_results USING (participant_id)
GROUP BY person_id, first_name, last_name
