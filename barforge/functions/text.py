"""String predicates and case mapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus Java's whitespace class (which adds the ASCII separators).
_BLANK = r"^[\p{IsWhite_Space}\p{javaWhitespace}]*$"


def is_blank(c: Column) -> Column:
    """True when the string is null, empty or only white space (tabs and Unicode spaces too)."""
    return c.isNull() | c.rlike(_BLANK)


def upper_symbol(c: Column) -> Column:
    """Upper-case with full Unicode case mapping ('ß' becomes 'SS'); no trimming."""
    return F.upper(c)
