SELECT * FROM mitems
