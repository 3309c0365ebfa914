"""Array functions that stay inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LOOKUP_VALUES = 10_000


def lookup_by_position(values: Sequence, position: Column) -> Column:
    """The entry of a small local list at a position counted from 0; null outside the list.

    The list travels to every task inside the plan, so its length is checked.
    """
    if len(values) > MAX_LOOKUP_VALUES:
        raise ValueError(
            f"A shared list may hold {MAX_LOOKUP_VALUES} values; join a table for more"
        )
    return F.get(F.lit(list(values)), position.try_cast("int"))


def square_elements(numbers: Column | str) -> Column:
    """Every element squared, as a 32-bit float."""
    return F.transform(
        numbers,
        lambda number: (number.cast("double") * number.cast("double")).cast("float"),
    )
