-- Whether name is at most one edit from the other text. DuckDB's levenshtein counts bytes.
abs(length(name) - length($1)) <= 1 AND levenshtein(name, $1) <= 4 AND list_bool_or([
    left(name, kept) = left($1, kept)
        AND substr(name, kept + 1 + (length(name) >= length($1))::INT)
            = substr($1, kept + 1 + (length($1) >= length(name))::INT)
    FOR kept IN range(least(length(name), length($1)) + 1)
])
