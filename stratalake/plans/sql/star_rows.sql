SELECT * FROM star
