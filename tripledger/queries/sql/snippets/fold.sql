translate(
    lower(trim(replace($1, chr(160), ' '), ' ')),
    'áàâãäéèêëíìîïóòôõöúùûüçñ',
    'aaaaaeeeeiiiiooooouuuucn'
)
