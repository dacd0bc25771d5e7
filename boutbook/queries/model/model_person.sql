SELECT person_id, first_name, last_name FROM persons
