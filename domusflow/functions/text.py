"""Text normalisation built on Spark's string expressions.

``trim`` in Spark removes only the U+0020 space, which is exactly the rule the
feed needs: tabs and no-break spaces are data, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Leading and trailing U+0020 spaces removed; NULL stays NULL."""
    return F.trim(col(c))


def lower_trimmed(c: Column | str) -> Column:
    return F.lower(trimmed(c))


def upper_trimmed(c: Column | str) -> Column:
    return F.upper(trimmed(c))


def blank_as_null(c: Column) -> Column:
    """'' becomes NULL (apply after trimming)."""
    return F.nullif(c, F.lit(""))


def capitalized_words(c: Column | str) -> Column:
    """Each space-separated word with its first letter upper-cased and the
    rest lower-cased (``like-new`` gives ``Like-new``)."""
    return F.initcap(col(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    return col(c).isNull() | (trimmed(c) == "")
