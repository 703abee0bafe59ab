SELECT * FROM names
