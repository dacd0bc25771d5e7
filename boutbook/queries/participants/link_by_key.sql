SELECT match_id, year, weight, w_name, w_school, l_name, l_school,
    (['participant', w_name, w_school, weight, year::VARCHAR]).as_uuid() AS w_participant_id,
    (['participant', l_name, l_school, weight, year::VARCHAR]).as_uuid() AS l_participant_id
FROM named
