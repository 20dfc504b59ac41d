CASE WHEN @is_number($1) THEN try_cast(trunc(try_cast($1 AS DECIMAL(38, 18))) AS BIGINT) END
