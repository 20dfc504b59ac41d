"""Text normalization and comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in an export: the default NA values of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accented characters and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuucn"

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming spaces, lowercasing and removing accents."""
    space_normalized = F.replace(text, F.lit(_NO_BREAK_SPACE), F.lit(" "))
    return F.translate(
        F.lower(F.trim(space_normalized)), _ACCENTED_CHARS, _UNACCENTED_CHARS
    )


def clean_header(name: Column) -> Column:
    """Remove quotes and BOMs from a column name, normalize no-break spaces and trim whitespace."""
    cleaned = F.translate(name, f'{_NO_BREAK_SPACE}"{_BYTE_ORDER_MARK}', " ")
    return F.regexp_replace(cleaned, r"\A\s+|\s+\z", "")


def content_digest(*columns: Column) -> Column:
    """Return a SHA-256 hash of the values in ``columns``, keeping null distinct from any string."""
    serialized = F.to_json(F.array(*columns))
    return F.unhex(F.sha2(serialized, 256))
