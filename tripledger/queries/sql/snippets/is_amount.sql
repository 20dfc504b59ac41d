regexp_full_match($1, '[ \t-\r]*[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
