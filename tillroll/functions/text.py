"""Text clean-up and whole-field pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: space, tab, CR, LF and the other controls.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def strip_controls(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends; other characters, inner ones included, stay."""
    return F.trim(col, F.lit(CONTROL_CHARS))


def strip_number_text(col: Column) -> Column:
    """Strip a numeric field, drop surrounding double quotes, then strip again."""
    return strip_controls(F.trim(strip_controls(col), F.lit('"')))


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (``rlike`` only searches)."""
    return col.rlike(rf"\A(?:{pattern})\z")
