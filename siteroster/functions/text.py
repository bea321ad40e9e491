"""Column expressions for text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters. Spark's built-in ``trim`` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Strip the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(column_name: str) -> Column:
    """Check that a column is neither null nor empty, in a form that allows predicate pushdown."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 text, or null for null input."""
    return F.sha2(text, 256)
