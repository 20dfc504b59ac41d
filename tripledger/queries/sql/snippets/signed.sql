CASE WHEN @is_amount($1)
    THEN try_cast(round(try_cast(replace($1, ',', '.') AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))
END
