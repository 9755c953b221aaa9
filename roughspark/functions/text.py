"""Token patterns and line clean-up for text inputs.

Patterns end in ``\\z``, the very end of the text; ``$`` would also match before
a last line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Hex, "NaN", "Infinity", "NA" and empty fields do not match.
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number: optional sign and digits only.
INT_TOKEN = r"^[+-]?[0-9]+\z"

# An attribute id as written in a candidate file (same form as INT_TOKEN).
ID_TOKEN = INT_TOKEN


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of spaces and tabs."""
    return line.rlike(r"^[ \t]*\z")
