SELECT m.*, participant_id AS l_participant_id
FROM named m LEFT JOIN variants v ON (l_name, l_school, m.weight, m.year)
    IS NOT DISTINCT FROM (name, school, v.weight, v.year)
