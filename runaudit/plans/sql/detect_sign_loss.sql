SELECT * FROM formulas
