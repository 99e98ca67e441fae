"""Column expressions that normalise and tokenise text for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only spaces. Null input returns null."""
    return trim(text) == ""


def folded(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks to one space, then apply ``folded``."""
    return folded(regexp_replace(text, r"[ \t\r\n]+", " "))


def extract_digits(text: Column | str) -> Column:
    """Return the ASCII digits in the text, or null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def distinct_words(text: Column | str) -> Column:
    """Split on spaces and return the distinct lowercased words, keeping punctuation attached."""
    return array_distinct(array_remove(split(lower(text), " "), ""))


def tokens(text: Column | str) -> Column:
    """Tokenise into lowercased runs of Unicode letters and digits, for use in text models."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
