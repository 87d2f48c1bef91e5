"""String expressions. All run in the JVM and process the full string."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_literal(text: Column, search: str, replacement: str) -> Column:
    """Replace every case-sensitive occurrence of ``search``. Both strings are literals, not regex patterns."""
    return F.replace(text, F.lit(search), F.lit(replacement))


def fold(text: Column) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim. Return null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), "[ \t\r\n]+", " ")), F.lit("")
    )


def location_country(location: Column) -> Column:
    """Extract the lowercase country from a "town, region, country" string. Return null if it is empty or "n/a"."""
    country = F.lower(F.trim(F.substring_index(location, ",", -1)))
    return F.when(~country.isin("", "n/a"), country)


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if both are present."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(
        field
    )


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
