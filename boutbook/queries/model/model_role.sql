SELECT role_id, person_id, role_type FROM persons
