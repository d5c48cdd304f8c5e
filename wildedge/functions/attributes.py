"""Reading housing codes out of the free attribute text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable code: two ASCII digits, or a sign and one ASCII digit. ``\z``
# anchors at the very end, so a trailing newline never matches.
CODE_PATTERN = r"^(?:[0-9]{2}|[+-][0-9])\z"


def trimmed_attribute(col: Column) -> Column:
    """The text with leading and trailing U+0020 spaces removed (tabs stay)."""
    return F.btrim(col, F.lit(" "))


def is_code_text(col: Column) -> Column:
    """True when the trimmed text is exactly a two-character base-10 integer."""
    t = trimmed_attribute(col)
    return (F.length(t) == 2) & t.rlike(CODE_PATTERN)


def attribute_code(col: Column) -> Column:
    """The integer the text reads as, NULL when it is not a readable code."""
    t = trimmed_attribute(col)
    return F.when(is_code_text(col), t.try_cast("smallint"))
