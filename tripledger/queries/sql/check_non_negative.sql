SELECT * FROM negative_cells
