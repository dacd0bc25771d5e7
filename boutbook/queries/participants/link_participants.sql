SELECT m.*, w.participant_id AS w_participant_id, l.participant_id AS l_participant_id
FROM named m
LEFT JOIN variants w ON (w_name, w_school, m.weight, m.year)
    IS NOT DISTINCT FROM (w.name, w.school, w.weight, w.year)
LEFT JOIN variants l ON (l_name, l_school, m.weight, m.year)
    IS NOT DISTINCT FROM (l.name, l.school, l.weight, l.year)
