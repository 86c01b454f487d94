"""Parse names, tickets and cabins. All regexes run in linear time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip whitespace from both ends; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def extract_surname(full_name: Column) -> Column:
    """Return the text before the first comma, or the whole name if there is no comma."""
    return strip(F.substring_index(full_name, ",", 1))


def extract_title(full_name: Column) -> Column:
    """Extract the text from the first comma not directly followed by a period to the next period.

    Return null if there is no such comma or period.
    """
    title = F.regexp_extract(full_name, r"^[^,]*+(?:,\.[^,]*+)*+,([^.]++)\.", 1)
    return strip(F.nullif(title, F.lit("")))


def remove_digits(text: Column) -> Column:
    return strip(F.translate(text, "0123456789", ""))


def extract_number_prefix(text: Column) -> Column:
    """Extract the trailing digits except the last, so neighbouring numbers share a prefix."""
    return F.coalesce(
        F.regexp_extract(text, r"(?<![0-9])([0-9]*)[0-9]\z", 1), F.lit("")
    )


def first_character(text: Column, default: str) -> Column:
    return F.when(text != "", F.substring(text, 1, 1)).otherwise(default)


def composite_key(*parts: Column) -> Column:
    """Join the parts with hyphens. Unlike ``concat_ws``, return null if any part is null."""
    tokens = [token for part in parts for token in (F.lit("-"), part.cast("string"))]
    return F.concat(*tokens[1:])
