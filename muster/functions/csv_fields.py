"""Split individual CSV lines into fields and cast them.

``from_csv`` repairs unclosed quotes and parses numbers leniently, so it cannot report why a line is
malformed. These expressions can. They use possessive quantifiers to avoid backtracking on long
lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Field values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

INTEGER_PATTERN = r"^-?[0-9]++\z"
DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'\G((?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+),'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, quotes included, stopping at the first unclosed quote."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def has_closed_quotes(fields: Column, line: Column) -> Column:
    """Check whether the result of ``split_fields`` covers the whole line."""
    return F.array_join(fields, ",") == line


def field_text(field: Column) -> Column:
    """Unquote a field, returning null for missing-value markers."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    # The cheap first check short-circuits for nearly all fields, which avoids unquoting twice.
    is_missing = F.replace(field, F.lit('"')).isin(*MISSING_MARKERS) & text.isin(
        *MISSING_MARKERS
    )
    return F.when(is_missing, None).otherwise(text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``. Numbers yield null unless in plain notation and within range."""
    if data_type == StringType():
        return text
    number = text.try_cast(data_type)
    if data_type == DoubleType():
        return F.when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(text.rlike(INTEGER_PATTERN), number)
