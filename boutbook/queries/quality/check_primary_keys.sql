SELECT table_name, key_1, key_2,
    if(key_1 IS NULL OR table_name = 'app_participant_match' AND key_2 IS NULL, 'null', 'repeated')
        AS problem,
    count(*) AS row_count
FROM (
    SELECT 'app_participant_match' AS table_name, match_id AS key_1, participant_id AS key_2
    FROM app_participant_match
    UNION ALL SELECT 'app_person', person_id, NULL FROM app_person
    UNION ALL SELECT 'app_role', role_id, NULL FROM app_role
    UNION ALL SELECT 'app_school', school_id, NULL FROM app_school
    UNION ALL SELECT 'app_tournament', tournament_id, NULL FROM app_tournament
    UNION ALL SELECT 'app_participant', participant_id, NULL FROM app_participant
    UNION ALL SELECT 'app_match', match_id, NULL FROM app_match
)
GROUP BY table_name, key_1, key_2 HAVING problem = 'null' OR row_count > 1
