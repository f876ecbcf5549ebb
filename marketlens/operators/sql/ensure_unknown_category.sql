SELECT * FROM cat1
