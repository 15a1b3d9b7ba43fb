SELECT * FROM missed
