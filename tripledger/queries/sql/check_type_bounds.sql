SELECT * FROM oversized_cells
