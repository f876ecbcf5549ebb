SELECT * FROM morders
