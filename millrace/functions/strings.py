"""String tokenisation and truncation functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELLIPSIS = "..."


def preview(text: Column, max_length: int = 240) -> Column:
    """Truncate text for display to `max_length` characters, including the ellipsis; null becomes an empty string."""
    truncated = F.concat(
        F.substring(text, 1, max_length - len(_ELLIPSIS)), F.lit(_ELLIPSIS)
    )
    return F.when(F.length(text) > max_length, truncated).otherwise(
        F.coalesce(text, F.lit(""))
    )


def words(text: Column) -> Column:
    """Lowercase the text and tokenise it into sequences of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def word_count(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace; return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def sentences(text: Column) -> Column:
    """Split text into sentences on ASCII whitespace that follows '.', '!' or '?'."""
    return F.split(text, r"(?<=[.!?])\s+")


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*(F.lit(part) for part in parts))
