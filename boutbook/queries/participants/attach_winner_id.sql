SELECT m.*, participant_id AS w_participant_id
FROM named m LEFT JOIN variants v ON (w_name, w_school, m.weight, m.year)
    IS NOT DISTINCT FROM (name, school, v.weight, v.year)
