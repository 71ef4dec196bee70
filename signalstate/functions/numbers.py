"""Strict parsing of numeric strings. Invalid input returns null instead of raising an error."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when
from pyspark.sql.types import DataType

from signalstate.functions.columns import ColumnOrName, as_column
from signalstate.schemas import INT

# Spark's casts also accept tabs, line breaks, hexadecimal floats and type suffixes.
_INTEGER = r"^ *+[+-]?\d++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# At or above this magnitude doubles are over 0.01 apart, so rounding to hundredths is a no-op.
_ROUNDING_LIMIT = 2.0**46


def finite(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    return when(F.abs(value) < inf, value)


def parse_integer(text: ColumnOrName, data_type: DataType = INT) -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, ignoring surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def round_hundredths(value: ColumnOrName) -> Column:
    """Round a double to two decimal places using its exact binary value, with ties to even.

    ``bround`` uses the shortest decimal representation instead, so it treats 2.675 (stored as
    2.67499...) as a tie. Dekker's split recovers the rounding error of the multiplication by 100,
    and the sign of that error distinguishes an exact tie from an apparent one.
    """
    value = as_column(value)
    scaled = value * 100
    split_product = value * float(2**27 + 1)
    high_part = split_product - (split_product - value)
    error = (high_part * 100 - scaled) + (value - high_part) * 100
    nearest = rint(scaled)
    corrected = rint(scaled + signum(error) / 2)
    hundredths = when(F.abs(scaled - nearest) == 0.5, corrected).otherwise(nearest)
    return when(F.abs(value) < _ROUNDING_LIMIT, hundredths / 100).otherwise(value)
