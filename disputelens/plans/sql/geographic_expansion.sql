SELECT * FROM expansion
