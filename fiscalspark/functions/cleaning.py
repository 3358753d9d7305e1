"""Cell cleaning and conversion as native Column expressions.

Every converter returns a pair ``(value, bad)``: ``value`` is the typed
result (NULL for an empty cell) and ``bad`` is true exactly when a non-empty
cell could not be converted.  Loads collect ``bad`` cells as findings instead
of raising, so one pass reports every problem of a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming cells: tab to carriage
# return, the information separators, space, NEL, NBSP, the Ogham space, the
# Unicode spaces U+2000 to U+200A, the line and paragraph separators, the
# narrow no-break space, the medium mathematical space and the ideographic space.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x20)]
    + [" ", "\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])

# The ASCII ones among them.  Trimming takes longer the more characters it looks for.
ASCII_WHITESPACE_CHARS = "".join(c for c in WHITESPACE_CHARS if c.isascii())

# Thousands separators removed from space-grouped integers: space and NBSP.
GROUPING_SPACES = " \u00a0"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^[+-]?(?i:nan)$"

AMOUNT_TYPE = "decimal(20,2)"


def whitespace_in(*cells: str) -> Column:
    """The white space that can occur in these cells of a line: only the ASCII characters if all cells are ASCII."""
    text = F.concat_ws("", *cells)
    return F.when(F.octet_length(text) == F.length(text), F.lit(ASCII_WHITESPACE_CHARS)).otherwise(F.lit(WHITESPACE_CHARS))


def trim_ws(c: Column | str, whitespace: Column | None = None) -> Column:
    """Trim Unicode white space at both ends; NULL stays NULL (no regex).

    ``whitespace`` are the characters to look for, if fewer can occur.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE_CHARS) if whitespace is None else whitespace)


def clean(c: Column | str, whitespace: Column | None = None) -> Column:
    """Trimmed text, NULL when empty."""
    return F.nullif(trim_ws(c, whitespace), F.lit(""))


def clean_or_empty(c: Column | str) -> Column:
    """Trimmed text, the empty string when missing (hierarchy files)."""
    return F.coalesce(trim_ws(c), F.lit(""))


def to_integer(text: Column) -> tuple[Column, Column]:
    """Strict integer: optional sign and digits only; ``120.0`` fails."""
    ok_shape = text.rlike(INTEGER_PATTERN)
    value = F.when(ok_shape, text.try_cast("int"))
    return value, text.isNotNull() & value.isNull()


def to_decimal(text: Column, dtype: str = AMOUNT_TYPE) -> tuple[Column, Column]:
    """Decimal number, ``nan`` as NULL; anything else non-numeric fails."""
    is_nan = text.rlike(NAN_PATTERN)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    bad = text.isNotNull() & ~is_nan & value.isNull()
    return value, bad


def to_truncated_int(text: Column) -> tuple[Column, Column]:
    """Decimal text truncated toward zero to an integer, ``nan`` as NULL."""
    dec, bad_dec = to_decimal(text, "decimal(38,9)")
    value = dec.try_cast("int")
    bad = bad_dec | (dec.isNotNull() & value.isNull())
    return value, bad


def to_spaced_integer(text: Column, dtype: str = AMOUNT_TYPE) -> tuple[Column, Column]:
    """Integer written with space or NBSP grouping, e.g. ``12 345 678``."""
    squeezed = F.translate(text, GROUPING_SPACES, "")
    ok_shape = squeezed.rlike(INTEGER_PATTERN)
    value = F.when(ok_shape, squeezed.try_cast(dtype))
    return value, text.isNotNull() & value.isNull()


def lenient_amount(text: Column) -> Column:
    """Whole euros from loosely written text: spaces dropped, comma as the
    decimal point, truncated toward zero; blank, ``nan`` and junk give 0."""
    squeezed = F.translate(F.coalesce(text, F.lit("")), GROUPING_SPACES, "")
    dotted = F.translate(trim_ws(squeezed), ",", ".")
    dec = F.when(dotted.rlike(DECIMAL_PATTERN), dotted.try_cast("decimal(38,6)"))
    return F.coalesce(dec.try_cast("long"), F.lit(0).cast("long"))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_number_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN) & ~text.rlike(NAN_PATTERN)


# SQL twins of the cleaning rules, used by the reference SQL of the queries
# (DuckDB dialect), so both engines trim and convert with the same rules.

def sql_clean(col: str) -> str:
    """Trimmed text, NULL when empty."""
    return f"NULLIF(trim({col}, '{WHITESPACE_CHARS}'), '')"


def sql_clean_or_empty(col: str) -> str:
    return f"coalesce(trim({col}, '{WHITESPACE_CHARS}'), '')"


def sql_integer(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def sql_is_nan(text: str) -> str:
    return f"regexp_full_match(lower({text}), '[+-]?nan')"


def sql_decimal(text: str, dtype: str = "DECIMAL(20,2)") -> str:
    pattern = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {dtype}) END)"


def sql_truncated_int(text: str) -> str:
    return f"TRY_CAST(trunc({sql_decimal(text, 'DECIMAL(38,9)')}) AS INTEGER)"


def sql_spaced_integer(text: str) -> str:
    squeezed = f"replace(replace({text}, ' ', ''), '{chr(0xA0)}', '')"
    return (f"(CASE WHEN regexp_full_match({squeezed}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({squeezed} AS DECIMAL(20,2)) END)")
