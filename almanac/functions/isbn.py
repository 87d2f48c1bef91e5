"""ISBN-10 normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.functions.text import matches_fully

ISBN_LENGTH = 10


def clean_isbn(raw: Column) -> Column:
    """Keep only digits and X, and restore leading zeros. Return null if the stripped value is empty or too long."""
    stripped = F.translate(F.regexp_replace(raw, "[^0-9xX]", ""), "x", "X")
    return F.when(
        F.length(stripped).between(1, ISBN_LENGTH), F.lpad(stripped, ISBN_LENGTH, "0")
    )


def is_clean_isbn(raw: Column) -> Column:
    """Check whether ``clean_isbn`` would leave the string unchanged."""
    return matches_fully(raw, f"[0-9X]{{{ISBN_LENGTH}}}")


def has_valid_check_digit(isbn: Column) -> Column:
    """Check whether the ten digits, weighted 10 down to 1, sum to a multiple of 11. Never returns null."""
    digits = [
        F.instr(F.lit("0123456789X"), isbn.substr(index + 1, 1)) - 1
        for index in range(ISBN_LENGTH)
    ]
    checksum = sum(digit * (ISBN_LENGTH - index) for index, digit in enumerate(digits))
    return F.when(matches_fully(isbn, "[0-9]{9}[0-9X]"), checksum % 11 == 0).otherwise(
        False
    )
