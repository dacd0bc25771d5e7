SELECT *, count(*) AS row_count
FROM (
    SELECT 'app_role' AS table_name, 'person_id' AS column_name, person_id AS missing_id
    FROM app_role ANTI JOIN app_person USING (person_id)
    UNION ALL
    SELECT 'app_participant', 'role_id', role_id
    FROM app_participant ANTI JOIN app_role USING (role_id)
    UNION ALL
    SELECT 'app_participant', 'school_id', school_id
    FROM app_participant ANTI JOIN app_school USING (school_id)
    UNION ALL
    SELECT 'app_match', 'tournament_id', tournament_id
    FROM app_match ANTI JOIN app_tournament USING (tournament_id)
    UNION ALL
    SELECT 'app_participant_match', 'match_id', match_id
    FROM app_participant_match ANTI JOIN app_match USING (match_id)
    UNION ALL
    SELECT 'app_participant_match', 'participant_id', participant_id
    FROM app_participant_match ANTI JOIN app_participant USING (participant_id)
    UNION ALL
    SELECT 'app_participant_match', 'next_match_id', next_match_id
    FROM app_participant_match ANTI JOIN app_match m ON m.match_id = next_match_id
)
WHERE missing_id IS NOT NULL GROUP BY ALL
