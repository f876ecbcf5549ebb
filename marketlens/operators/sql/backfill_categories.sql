SELECT * FROM cats
