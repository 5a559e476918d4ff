SELECT * FROM payers
