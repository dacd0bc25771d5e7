SELECT * FROM persons
