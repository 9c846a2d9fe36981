"""Column expressions over text: normalising codes and reading number strings.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After removing every comma: an optional leading minus, then digits only.
INT_STRING_PATTERN = r"^-?[0-9]+\z"
# After removing every comma: an optional leading minus, then digits with at
# most one decimal point and at least one digit.
DECIMAL_STRING_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


# ASCII white space, which codes and categorical text may carry around them.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """Questionnaire codes: white space around removed, upper case."""
    return F.upper(F.btrim(_col(c), F.lit(WHITE_SPACE)))


def norm_text(c: Column | str) -> Column:
    """Free categorical text: white space around removed, lower case."""
    return F.lower(F.btrim(_col(c), F.lit(WHITE_SPACE)))


def without_commas(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), ",", "")


def is_int_string(c: Column | str) -> Column:
    """True when the value, commas removed, is an optionally negative integer.

    No trimming: blanks, '+', exponents and other characters fail. Null stays null.
    """
    return without_commas(c).rlike(INT_STRING_PATTERN)


def is_decimal_string(c: Column | str) -> Column:
    """True when the value, commas removed, is digits with at most one '.'."""
    return without_commas(c).rlike(DECIMAL_STRING_PATTERN)


def parse_decimal_string(c: Column | str) -> Column:
    """The value as a double when it is a decimal string, else null."""
    c = _col(c)
    return F.when(is_decimal_string(c), without_commas(c).cast("double"))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Drop ``prefix`` from values that start with it; other values unchanged."""
    c = _col(c)
    if not prefix:
        return c
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def strip_suffix(c: Column | str, suffix: str) -> Column:
    """Drop ``suffix`` from values that end with it; other values unchanged."""
    c = _col(c)
    if not suffix:
        return c
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix))).otherwise(c)
