SELECT name, school, weight AS weight_class, year, whole_seed AS seed, lowest_id AS wrestler_id,
    (['participant', name, school, weight, year::VARCHAR]).as_uuid() AS participant_id,
    (['role', lowest_id.as_jvm_text(), key_name, key_school]).as_uuid() AS role_id,
    if(school IS NULL, NULL, (['school', school]).as_uuid()) AS school_id
FROM entries
