sum($1)::DECIMAL(30, 2)
