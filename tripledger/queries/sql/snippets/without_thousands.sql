CASE WHEN contains($1, ',') THEN replace($1, '.', '') ELSE $1 END
