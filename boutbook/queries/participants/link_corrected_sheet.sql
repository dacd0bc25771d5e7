SELECT * FROM linked
