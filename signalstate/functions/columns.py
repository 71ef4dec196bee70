"""Helpers for building column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col, explode, get, lit, split, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every term of a filter, which
    multiplies the cost of parsing. Spark cannot push such a filter below a generator.
    Use this as the top-level expression of a ``withColumn`` or of one item in a ``select``.
    """
    return explode(array(value))


def constant_array(values: Iterable[object], element_type: str = "long") -> Column:
    """Build a constant array from one or more values, which must not contain commas.

    The values are sent as one string literal, so planning stays fast even with a million of them.
    """
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def range_index(
    value: Column, starts: Sequence[object], element_type: str = "long"
) -> Column:
    """Binary search sorted ``starts`` for the index of the last one <= ``value``, or 0 if none."""
    bounds = constant_array(starts, element_type)
    steps = constant_array(
        (2**n for n in reversed(range(len(starts).bit_length()))), "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )
