"""Parsing of historian text cells into typed values.

Historian cells use a decimal comma, may be padded with spaces, and may hold a
status word, a diagnostic sentence or ``NaN`` instead of a number. A cell is a
number only when, trimmed of spaces and with every comma read as a point, it is
a plain decimal number (sign and exponent allowed). Anything else, including a
thousands mark such as ``3.043,124``, becomes null, and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The only accepted hour-stamp layout.
HOUR_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
HOUR_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalised_number_text(cell: Column) -> Column:
    return F.replace(F.trim(cell), F.lit(","), F.lit("."))


def parse_signal(cell: Column) -> Column:
    """Text cell to double; null for anything that is not a decimal number."""
    text = normalised_number_text(cell)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_hour_stamp(cell: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; null for other layouts."""
    return F.when(
        cell.rlike(HOUR_STAMP_PATTERN),
        F.try_to_timestamp(cell, F.lit(HOUR_STAMP_FORMAT)),
    )


def is_blank(cell: Column) -> Column:
    """Non-null cell that is empty after trimming spaces."""
    return cell.isNotNull() & (F.trim(cell) == F.lit(""))
