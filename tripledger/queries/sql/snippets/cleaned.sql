greatest(coalesce(@signed($1), 0), 0)::DECIMAL(18, 2)
