"""Column helpers shared by the operators that stay inside Spark's own functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words in order: runs of anything but blank and control white space. Null: none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def head(items: Column, drop: int) -> Column:
    """All but the last `drop` elements."""
    return F.slice(items, F.lit(1), F.greatest(F.size(items) - drop, F.lit(0)))


def tail(items: Column, drop: int) -> Column:
    """All but the first `drop` elements."""
    return F.slice(items, F.lit(drop + 1), F.greatest(F.size(items) - drop, F.lit(0)))


def pair_hashes(left: Column, right: Column) -> Column:
    """Element-wise hash of two arrays of equal length."""
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def double_array(values) -> Column:
    """A constant array<double> of six digits each, folded into the plan as one literal."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
