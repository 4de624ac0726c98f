SELECT * FROM first_silver
